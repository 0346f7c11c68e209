"""Migration flows between countries, counted by distinct migrant.

Both reports pre-aggregate migrations by migrant. On a shared warehouse, bucketing avoids a shuffle for that
aggregation and the join to migrants, and partition pruning limits the scan to the selected years.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.reports.countries import YearRange
from vereda.warehouse.members import get_destination_names
from vereda.warehouse.model import Warehouse


def filter_migrations_by_year(
    warehouse: Warehouse, years: YearRange | None
) -> DataFrame:
    """Return migrations with a non-null ``year``, optionally restricted to a year range.

    Spark resolves the matching periods first and pushes them down to the scan (dynamic partition pruning).
    """
    in_range = F.col("year").between(*years) if years else F.col("year").isNotNull()
    return warehouse["migrations"].join(
        warehouse["periods"].filter(in_range), "period_id"
    )


def _with_country_names(
    counts: DataFrame, warehouse: Warehouse, source_col: str, *measures: str
) -> DataFrame:
    """Resolve country ids to names and sum the measures by year, source and destination. Unmatched ids are dropped."""
    source_names = get_destination_names(warehouse).toDF("source_id", source_col)
    joined = counts.join(source_names, "source_id").join(
        get_destination_names(warehouse), "destination_country_id"
    )
    return joined.groupBy("year", source_col, "destination_country").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def flows(warehouse: Warehouse, years: YearRange | None = None) -> DataFrame:
    """Count distinct ``people``, ``migrations`` and ``ended`` migrations by year, origin and destination.

    A migration has ended if the migrant returned or was deported.
    """
    ended_count = F.count_if(
        F.col("migration_status").isin("Returned", "Deported")
    ).alias("ended")
    keys = ["year", "destination_country_id"]
    measures = ["people", "migrations", "ended"]
    per_migrant = filter_migrations_by_year(warehouse, years).groupBy(
        "migrant_id", *keys
    )
    per_migrant = per_migrant.agg(
        F.lit(1).alias("people"), F.count("*").alias("migrations"), ended_count
    )
    origins = warehouse["migrants"].selectExpr(
        "migrant_id", "origin_country_id AS source_id"
    )
    per_flow = per_migrant.join(origins, "migrant_id").groupBy("source_id", *keys)
    return _with_country_names(
        per_flow.agg(*(F.sum(name).alias(name) for name in measures)),
        warehouse,
        "origin_country",
        *measures
    )


def onward_moves(warehouse: Warehouse, years: YearRange | None = None) -> DataFrame:
    """Count, per year, the ``people`` whose destination changed since their previous year with a migration.

    Migrations are deduplicated by migrant and year, keeping the highest id. This limits each window
    partition to one row per year, however many migrations the migrant has.
    """
    last_destination = F.max_by("destination_country_id", "migration_id").alias(
        "destination_country_id"
    )
    yearly_destinations = (
        filter_migrations_by_year(warehouse, years)
        .groupBy("migrant_id", "year")
        .agg(last_destination)
    )
    previous_destination = F.lag("destination_country_id").over(
        Window.partitionBy("migrant_id").orderBy("year")
    )
    moves = yearly_destinations.withColumn("source_id", previous_destination).filter(
        "source_id != destination_country_id"
    )
    counts = moves.groupBy("year", "source_id", "destination_country_id").agg(
        F.count("*").alias("people")
    )
    return _with_country_names(counts, warehouse, "previous_country", "people")
