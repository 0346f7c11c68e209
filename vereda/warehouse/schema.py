"""Schemas and constraints for the fourteen warehouse tables."""

from dataclasses import dataclass

from vereda.vocabulary import (
    ACTIONS,
    IMPACT_TYPES,
    INITIAL_STATUS,
    RISK_TYPES,
    SEXES,
    STATUSES,
)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Null satisfies every constraint except ``required``."""

    name: str
    type: str = "bigint"
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table with a generated primary ``key``. Strings in ``unique`` keys are lowercased for comparison."""

    key: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *(field.name for field in self.fields)]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                f"{self.key} bigint",
                *(f"{field.name} {field.type}" for field in self.fields),
            ]
        )

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)


def _required_string_field(name: str, max_length: int) -> Field:
    return Field(name, "string", required=True, max_length=max_length)


def _bridge(column: str, parent: str) -> Table:
    return Table(
        "id",
        (
            Field("migration_id", required=True, parent="migrations"),
            Field(column, required=True, parent=parent),
        ),
        unique=(("migration_id", column),),
    )


TABLES = {
    "regions": Table(
        "region_id", (_required_string_field("name", 100),), unique=(("name",),)
    ),
    "countries": Table(
        "country_id",
        (
            _required_string_field("name", 150),
            Field("iso_code", "string", max_length=10),
            Field("region_id", parent="regions"),
        ),
        unique=(("name",), ("iso_code",)),
    ),
    "socioeconomic_levels": Table(
        "level_id",
        (_required_string_field("description", 100),),
        unique=(("description",),),
    ),
    "motive_categories": Table(
        "category_id", (_required_string_field("name", 100),), unique=(("name",),)
    ),
    "motives": Table(
        "motive_id",
        (
            _required_string_field("name", 150),
            Field("category_id", parent="motive_categories"),
        ),
    ),
    "periods": Table("period_id", (Field("year", "int", required=True),)),
    "risks": Table(
        "risk_id",
        (
            _required_string_field("description", 250),
            Field("type", "string", required=True, values=RISK_TYPES),
        ),
    ),
    "impacts": Table(
        "impact_id",
        (
            Field("type", "string", required=True, values=IMPACT_TYPES),
            _required_string_field("description", 250),
        ),
    ),
    "global_statistics": Table(
        "id",
        (
            Field("year", "int", required=True),
            Field("country_id", required=True, parent="countries"),
            Field("total_migrants", default=0),
            Field("world_percentage", "decimal(5,2)"),
            Field("source", "string", max_length=100),
        ),
    ),
    "migrants": Table(
        "migrant_id",
        (
            Field("age", "int", minimum=0),
            Field("sex", "string", required=True, values=SEXES),
            Field("origin_country_id", parent="countries"),
            Field("socioeconomic_level_id", parent="socioeconomic_levels"),
            Field("created_at", "timestamp"),
        ),
    ),
    "migrations": Table(
        "migration_id",
        (
            Field("migrant_id", required=True, parent="migrants"),
            Field("destination_country_id", required=True, parent="countries"),
            Field("motive_id", required=True, parent="motives"),
            Field("period_id", required=True, parent="periods"),
            Field(
                "migration_status", "string", values=STATUSES, default=INITIAL_STATUS
            ),
        ),
        unique=(("migrant_id", "destination_country_id", "period_id"),),
    ),
    "migration_risk": _bridge("risk_id", "risks"),
    "migration_impact": _bridge("impact_id", "impacts"),
    "audit": Table(
        "audit_id",
        (
            Field("call_id"),
            Field("affected_table", "string", max_length=100),
            Field("affected_id"),
            Field("action_type", "string", values=ACTIONS),
            Field("action_timestamp", "timestamp"),
            Field("db_user", "string", max_length=100),
        ),
    ),
}

AUDITED_TABLES = [name for name in TABLES if name != "audit"]


def get_referencing_columns(parent: str) -> list[tuple[str, str]]:
    """Return the (table, column) pair of every foreign key that references ``parent``."""
    return [
        (name, field.name)
        for name, table in TABLES.items()
        for field in table.fields
        if field.parent == parent
    ]


def depth(name: str) -> int:
    """Return the length of the longest foreign key chain from a table to a root table."""
    return max(
        (depth(field.parent) + 1 for field in TABLES[name].fields if field.parent),
        default=0,
    )
