"""A denormalized fact table for analysis: one row per migration, partitioned by year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.operators.frames import union_all
from vereda.operators.joins import lookup_join
from vereda.storage.editions import Snapshot, get_latest_snapshot, new_edition
from vereda.warehouse.members import get_destination_names
from vereda.warehouse.model import Warehouse

TABLE = "migration_facts"
FACT_COLUMNS = {
    "migration_id": "bigint",
    "migrant_id": "bigint",
    "year": "int",
    **dict.fromkeys(
        ["migration_status", "destination_country", "motive", "category", "sex"],
        "string",
    ),
    "age": "int",
    **dict.fromkeys(
        ["socioeconomic_level", "origin_country", "origin_region"], "string"
    ),
    **dict.fromkeys(["risks", "impacts"], "array<string>"),
}


def _aggregate_linked_names(warehouse: Warehouse) -> DataFrame:
    """Collect each migration's distinct ``risks`` and ``impacts`` into sorted arrays, bounded by the catalog size."""
    linked_names_df = union_all(
        warehouse[f"migration_{kind}"]
        .join(warehouse[f"{kind}s"], f"{kind}_id")
        .select("migration_id", F.col("description").alias(f"{kind}s"))
        for kind in ("risk", "impact")
    )
    aggregations = [
        F.sort_array(F.collect_set(column)).alias(column)
        for column in ("risks", "impacts")
    ]
    return linked_names_df.groupBy("migration_id").agg(*aggregations)


def build_migration_facts(warehouse: Warehouse) -> DataFrame:
    """Build one denormalized row per migration. Unmatched foreign keys produce nulls.

    The two shuffle joins run first so that they shuffle ids rather than names.
    """
    dimensions = [
        warehouse["periods"],
        get_destination_names(warehouse),
        warehouse["motives"].toDF("motive_id", "motive", "category_id"),
        warehouse["motive_categories"].toDF("category_id", "category"),
        warehouse["socioeconomic_levels"].toDF(
            "socioeconomic_level_id", "socioeconomic_level"
        ),
        warehouse["countries"].selectExpr(
            "country_id AS origin_country_id", "name AS origin_country", "region_id"
        ),
        warehouse["regions"].toDF("region_id", "origin_region"),
    ]
    facts_df = lookup_join(warehouse["migrations"], warehouse["migrants"], "migrant_id")
    facts_df = facts_df.join(_aggregate_linked_names(warehouse), "migration_id", "left")
    for dimension_df in dimensions:
        facts_df = facts_df.join(dimension_df, dimension_df.columns[0], "left")
    return facts_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("risks", "impacts")}
    ).select(*FACT_COLUMNS)


def _stored(snapshot: Snapshot) -> DataFrame:
    return snapshot.table(
        TABLE, ", ".join(f"{name} {dtype}" for name, dtype in FACT_COLUMNS.items())
    ).select(*FACT_COLUMNS)


def publish_facts(warehouse: Warehouse, out_dir: str | None) -> DataFrame:
    """Write the facts to a new snapshot and return them. Publish only if the row count matches ``migrations``."""
    with new_edition(warehouse.spark, out_dir) as snapshot:
        build_migration_facts(warehouse).write.parquet(
            f"{snapshot.folder}/{TABLE}.parquet", partitionBy="year"
        )
        facts_df = _stored(snapshot)
        if (actual := facts_df.count()) != (
            expected := warehouse["migrations"].count()
        ):
            raise RuntimeError(
                f"{expected} migrations gave {actual} facts; a table repeats one of its keys"
            )
    return facts_df


def read_facts(
    spark: SparkSession, out_dir: str, year_range: Sequence[int] | None = None
) -> DataFrame:
    """Read the latest published fact table, optionally pruning partitions to an inclusive year range."""
    if (snapshot := get_latest_snapshot(spark, out_dir)) is None:
        raise FileNotFoundError(f"no facts are published under {out_dir}")
    return (
        _stored(snapshot).filter(F.col("year").between(*year_range))
        if year_range
        else _stored(snapshot)
    )
