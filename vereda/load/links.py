"""Populate the two bridge tables.

No source relates migrations to risks or impacts. The links are *synthetic*, not observed:
migrations are assigned in id order, so that each risk and impact appears in the reports.
Link counts therefore do not reflect real frequencies; for observed data see
``analytics.estimates.aggregate_route_casualties``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.functions.text import trim_whitespace
from vereda.operators.numbering import number_rows

MIGRATIONS_PER_RISK = 10
MIGRATIONS_PER_IMPACT = 50


class IndexedMigrations(NamedTuple):
    """Migrations with a zero-based ``position`` in id order, and their row count."""

    positions: DataFrame
    size: int


def index_migrations(migrations_df: DataFrame) -> IndexedMigrations:
    return IndexedMigrations(
        *number_rows(
            migrations_df.select("migration_id"), ["migration_id"], "position", start=0
        )
    )


def index_first_migrations(
    migrations_df: DataFrame, min_count: int
) -> IndexedMigrations:
    """Index at least the first ``min_count`` migrations, or all if there are fewer, without sorting the rest."""
    min_id, max_id = migrations_df.agg(
        F.min("migration_id"), F.max("migration_id")
    ).first()
    id_span = min_count
    while min_id is not None and min_id + id_span <= max_id:
        head_df = migrations_df.filter(F.col("migration_id") < min_id + id_span)
        if head_df.count() >= min_count:
            return index_migrations(head_df)
        id_span *= 4
    return index_migrations(migrations_df)


def select_linkable_risks(risks_df: DataFrame) -> DataFrame:
    """Return the new risks that are untruncated, and so can be looked up by cause, with a zero-based ``turn`` index."""
    untruncated_df = risks_df.filter(F.col("description") == F.col("cause")).select(
        "risk_id", "cause"
    )
    return number_rows(untruncated_df, ["risk_id"], "turn", start=0)[0]


def build_risk_links(
    risks_df: DataFrame,
    migration_index: IndexedMigrations,
    after: int,
    per_risk: int = MIGRATIONS_PER_RISK,
) -> DataFrame:
    """Link each linkable risk to the next ``per_risk`` migrations, wrapping around after the last migration."""
    links_per_risk = min(per_risk, migration_index.size)
    slots_df = risks_df.withColumn(
        "slot", F.explode(F.lit(list(range(links_per_risk))).cast("array<int>"))
    )
    link_offset = F.col("turn") * links_per_risk + F.col("slot")
    links_df = slots_df.withColumns(
        {
            "id": link_offset + after + 1,
            "position": link_offset % max(migration_index.size, 1),
        }
    )
    return links_df.join(migration_index.positions, "position").select(
        "id", "risk_id", "slot", "migration_id", "cause"
    )


def assign_impacts_round_robin(
    impacts_df: DataFrame,
    migration_index: IndexedMigrations,
    after: int,
    per_impact: int = MIGRATIONS_PER_IMPACT,
    all_impacts: bool = False,
) -> DataFrame:
    """Assign every migration to an impact round-robin, flagging the first ``per_impact`` rounds as ``linked``.

    Only the latest impact of each type is used, unless ``all_impacts`` is set.
    """
    impact_groups_df = impacts_df.groupBy(
        F.col("impact_id").alias("hand") if all_impacts else trim_whitespace("type")
    ).agg(F.max("impact_id").alias("impact_id"), F.min("impact_id").alias("first_id"))
    indexed_impacts_df, impact_count = number_rows(
        impact_groups_df.select("impact_id", "first_id"), ["first_id"], "seat", start=0
    )
    position = F.col("position")
    round_size = F.lit(max(impact_count, 1))
    round_number = F.call_function("div", position, round_size) + 1
    return migration_index.positions.join(
        indexed_impacts_df, position % round_size == F.col("seat")
    ).select(
        (position + after + 1).alias("id"),
        "migration_id",
        "impact_id",
        round_number.alias("turn"),
        (round_number <= per_impact).alias("linked"),
    )


def risk_rows(links_df: DataFrame) -> DataFrame:
    return links_df.select("id", "migration_id", "risk_id")


def select_impact_rows(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.filter("linked").select("id", "migration_id", "impact_id")
