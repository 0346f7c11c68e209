"""Warehouse queries and maintenance: latest migrations, data repairs and deduplication of statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.functions.codes import allowed_or_default, in_range_or_default
from vereda.operators.dedup import keep_last
from vereda.operators.joins import flag_key_exists, lookup_join
from vereda.vocabulary import DEFAULT_AGE, DEFAULT_SEX, MAX_AGE, SEXES
from vereda.warehouse.members import get_default_ids, get_destination_names
from vereda.warehouse.model import Warehouse


def get_latest_migrations(warehouse: Warehouse) -> DataFrame:
    """Return each migrant's latest migration by id, with its destination, year and the migrant's migration count."""
    latest_df = keep_last(
        warehouse["migrations"], ["migrant_id"], "migration_id", migrations=F.count("*")
    )
    with_destination_df = lookup_join(
        latest_df, get_destination_names(warehouse), "destination_country_id"
    )
    with_year_df = lookup_join(with_destination_df, warehouse["periods"], "period_id")
    return with_year_df.select(
        "migrant_id",
        "migration_id",
        "destination_country",
        "year",
        "migration_status",
        "migrations",
    )


def repair_migrants(warehouse: Warehouse) -> DataFrame:
    """Replace invalid values and unmatched foreign keys with defaults, and count the ``repairs`` per migrant."""
    default_ids = get_default_ids(warehouse)
    migrants_df = warehouse["migrants"]
    repaired_columns = {
        "age": in_range_or_default("age", 0, MAX_AGE, DEFAULT_AGE),
        "sex": allowed_or_default("sex", SEXES, DEFAULT_SEX),
    }
    for column, parent, default_id in (
        ("origin_country_id", "countries", default_ids["country"]),
        ("socioeconomic_level_id", "socioeconomic_levels", default_ids["level"]),
    ):
        migrants_df = flag_key_exists(
            migrants_df, warehouse.keys(parent).toDF(column), f"in_{parent}"
        )
        repaired_columns[column] = F.when(
            F.col(f"in_{parent}"), F.col(column)
        ).otherwise(default_id)
    repair_count = sum(
        (~value.eqNullSafe(F.col(column))).cast("int")
        for column, value in repaired_columns.items()
    )
    return migrants_df.withColumns(
        {**repaired_columns, "repairs": repair_count}
    ).select("migrant_id", *repaired_columns, "repairs")


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the lowest key and recording each group's size in ``copies``."""
    value_columns = [column for column in df.columns if column != key]
    deduplicated_df = df.groupBy(*value_columns).agg(
        F.min(key).alias(key), F.count("*").alias("copies")
    )
    return deduplicated_df.select(key, *value_columns, "copies")
