"""Schema constraints as Spark expressions. File storage does not enforce them, so rows are validated in bulk."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently, run_concurrently
from vereda.functions.codes import decode, replace_values
from vereda.operators.first_come import resolve_key_conflicts
from vereda.operators.frames import union_all, union_tagged
from vereda.operators.joins import flag_key_exists
from vereda.sources.tables import Tables
from vereda.storage.scratch import stage
from vereda.warehouse.model import LINK_TABLES, STORAGE_MAPPINGS, Warehouse
from vereda.warehouse.schema import AUDITED_TABLES, TABLES, Field, Table

# A single table definition covering both risk and impact links. See ``with_typed_entry_key``.
_STORED_LINKS_SCHEMA = Table(
    "link_id",
    (
        Field("migration_id", required=True, parent="migrations"),
        Field("typed_entry", parent="catalog_entries"),
    ),
    unique=(("migration_id", "typed_entry"),),
)


def with_typed_entry_key(df: DataFrame) -> DataFrame:
    """Add a composite key of ``kind`` and ``entry_id``, since a link must reference an entry of the same kind."""
    return df.withColumn("typed_entry", F.struct("kind", "entry_id"))


def _build_violation_conditions(field: Field) -> dict[str, Column]:
    """Map each of a field's constraints to the condition under which a row violates it."""
    value = F.col(field.name)
    conditions = {}
    if field.required:
        conditions["not_null"] = value.isNull()
    if field.minimum is not None:
        conditions["check"] = value < field.minimum
    if field.values:
        conditions["enum"] = ~value.isin(*field.values)
    if field.max_length:
        conditions["length"] = F.length(value) > field.max_length
    if field.parent:
        conditions["foreign_key"] = value.isNotNull() & ~F.col(f"found_{field.name}")
    return conditions


@dataclass(frozen=True)
class Constraints:
    """A table's constraints, bound to its current ``rows`` and the keys of its parent tables."""

    table: Table
    rows: DataFrame
    parent_keys: Callable[[str], DataFrame]

    @classmethod
    def of(cls, warehouse: Warehouse, name: str) -> "Constraints":
        return cls(TABLES[name], warehouse[name], warehouse.keys)

    @classmethod
    def of_stored_links(cls, tables: Tables) -> "Constraints":
        parent_keys = {
            "migrations": tables["migrations"].select("migration_id"),
            "catalog_entries": with_typed_entry_key(tables["catalog_entries"]).select(
                "typed_entry"
            ),
        }
        return cls(
            _STORED_LINKS_SCHEMA,
            with_typed_entry_key(tables["migration_links"]),
            parent_keys.get,
        )

    def _with_parents(self, df: DataFrame, fields: Sequence[Field]) -> DataFrame:
        for field in fields:
            if field.parent:
                df = flag_key_exists(
                    df,
                    self.parent_keys(field.parent).toDF(field.name),
                    f"found_{field.name}",
                )
        return df

    def with_fault(self, batch_df: DataFrame) -> DataFrame:
        """Add a ``fault`` column: ``bad_<column>`` for the leftmost column that violates a constraint, or null."""
        fields_by_name = {field.name: field for field in self.table.fields}
        fields = [
            fields_by_name[column]
            for column in batch_df.columns
            if column in fields_by_name
        ]
        rules = {
            field.name: _build_violation_conditions(field).values() for field in fields
        }
        errors = [
            F.when(reduce(or_, conditions), f"bad_{column}")
            for column, conditions in rules.items()
            if conditions
        ]
        first_error = F.coalesce(*errors, F.lit(None).cast("string"))
        return self._with_parents(batch_df, fields).select(
            *batch_df.columns, first_error.alias("fault")
        )

    def unique_keys(self) -> list[dict[str, Column]]:
        """Return the column expressions of each unique key, with strings lowercased for comparison."""
        return [
            {
                name: (
                    F.lower(name)
                    if self.table.field(name).type == "string"
                    else F.col(name)
                )
                for name in columns
            }
            for columns in self.table.unique
        ]

    def violations(self) -> DataFrame:
        """Return ``row_id``, ``rule`` and ``column_name`` per violation. A unique key's first occurrence is valid."""
        row_id = F.col(self.table.key).alias("row_id")
        checks = [
            F.when(
                condition,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(field.name).alias("column_name")
                ),
            )
            for field in self.table.fields
            for rule, condition in _build_violation_conditions(field).items()
        ]
        invalid_df = self._with_parents(self.rows, self.table.fields).filter(
            F.coalesce(*checks).isNotNull()
        )
        violation_dfs = [
            invalid_df.select(row_id, F.inline(F.array_compact(F.array(*checks))))
        ]
        for key in self.unique_keys():
            duplicates_df = self._later_holders(self.rows, key)
            violation_dfs.append(
                duplicates_df.select(
                    "row_id", F.lit("unique"), F.lit(next(iter(key)))
                ).toDF(*violation_dfs[0].columns)
            )
        return union_all(violation_dfs)

    def _later_holders(self, df: DataFrame, key: dict[str, Column]) -> DataFrame:
        """Return the ``row_id`` of every row that duplicates the unique key of a row with a lower id."""
        keyed_df = df.withColumns(key).select(
            F.col(self.table.key).alias("row_id"), *key
        )
        key_counts_df = keyed_df.groupBy(*key).agg(
            F.min("row_id").alias("first"), F.count("*").alias("rows")
        )
        # Stage the duplicate keys so Spark knows their size and only reshuffles the table if there are many.
        duplicate_keys_df = stage(key_counts_df.filter(F.col("rows") > 1))
        return (
            keyed_df.join(duplicate_keys_df, list(key))
            .filter(F.col("row_id") > F.col("first"))
            .select("row_id")
        )

    def refusals(self, get_rejected_keys: Callable[[str], DataFrame]) -> DataFrame:
        """Return the ``row_id`` and first ``reason`` of each row a database would reject when loading in id order.

        ``get_rejected_keys`` returns a parent table's rejected keys. Rejected rows do not count toward uniqueness.
        """
        foreign_keys = [field for field in self.table.fields if field.parent]
        flagged_df = self._with_parents(self.rows, foreign_keys)
        for field in foreign_keys:
            flagged_df = flag_key_exists(
                flagged_df,
                get_rejected_keys(field.parent).toDF(field.name),
                f"refused_{field.name}",
            )
        checks = [
            item
            for field in self.table.fields
            for item in _build_violation_conditions(field).items()
        ]
        reasons = {
            "invalid": [
                condition for rule, condition in checks if rule != "foreign_key"
            ],
            "dangling": [
                condition for rule, condition in checks if rule == "foreign_key"
            ],
            "orphaned": [F.col(f"refused_{field.name}") for field in foreign_keys],
        }
        reason = F.coalesce(
            *(
                F.when(condition, name)
                for name, conditions in reasons.items()
                for condition in conditions
            )
        )
        invalid_df = stage(
            flagged_df.select(
                F.col(self.table.key).alias("row_id"), reason.alias("reason")
            ).dropna()
        )

        valid_df = self.rows.join(
            invalid_df, F.col(self.table.key) == F.col("row_id"), "anti"
        )
        keys = self.unique_keys()
        if len(keys) > 1:
            key_columns = {
                f"claim_{name}": value for key in keys for name, value in key.items()
            }
            deduplicated_df = resolve_key_conflicts(
                valid_df.withColumns(key_columns), self.table.key, list(key_columns)
            )
            duplicate_dfs = [
                valid_df.join(deduplicated_df, self.table.key, "anti")
                .select(self.table.key)
                .toDF("row_id")
            ]
        else:
            duplicate_dfs = [self._later_holders(valid_df, key) for key in keys]
        return union_all(
            [
                invalid_df,
                *(df.withColumn("reason", F.lit("duplicate")) for df in duplicate_dfs),
            ]
        )


def find_all_violations(
    warehouse: Warehouse, names: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """Return the constraint violations in the named tables, tagged with ``table_name``."""
    violations_by_table = map_concurrently(
        warehouse.spark,
        names,
        lambda name: Constraints.of(warehouse, name).violations(),
    )
    return union_tagged(violations_by_table, "table_name")


def find_stored_violations(tables: Tables) -> DataFrame:
    """Return the constraint violations in the six-table layout, using that layout's table and column names."""
    names = [name for name in AUDITED_TABLES if name not in LINK_TABLES.values()]
    link_violations_df, other_violations_df = run_concurrently(
        tables.spark,
        Constraints.of_stored_links(tables).violations,
        lambda: find_all_violations(Warehouse.of_tables(tables), names),
    )
    violations_df = other_violations_df.unionByName(
        union_tagged({"migration_links": link_violations_df}, "table_name")
    )
    stored_columns = {"migration_links.typed_entry": "entry_id"}
    for name, mapping in STORAGE_MAPPINGS.items():
        stored_columns |= {
            f"{name}.{logical}": stored
            for logical, stored in zip(TABLES[name].columns, mapping.columns)
        }
    return violations_df.withColumns(
        {
            "table_name": replace_values(
                "table_name",
                {name: mapping.table for name, mapping in STORAGE_MAPPINGS.items()},
            ),
            "column_name": decode(
                F.concat_ws(".", "table_name", "column_name"),
                stored_columns,
                F.col("column_name"),
            ),
        }
    )
