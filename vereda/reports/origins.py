"""Asylum seeker origin reports. Rankings have one row per country, so window partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.numbers import log_scale, percent
from vereda.reports.countries import YearRange, filter_years
from vereda.vocabulary import HOME_COUNTRY
from vereda.warehouse.model import Warehouse

TOP_ORIGINS_COUNT = 6
TRACKED_ORIGINS_COUNT = 5


def origin_totals(
    asylum_totals: DataFrame,
    origin_names: Sequence[str] | None = None,
    home: str = HOME_COUNTRY,
) -> DataFrame:
    """Rank foreign origins by total migrants, optionally filtered to ``origin_names``. Ties are broken by name."""
    foreign_origins = asylum_totals.filter(F.col("origin_country") != home)
    if origin_names is not None:
        foreign_origins = foreign_origins.filter(
            F.col("origin_country").isin(list(origin_names))
        )
    return (
        foreign_origins.groupBy("origin_country")
        .agg(F.coalesce(F.sum("total_migrants"), F.lit(0)).alias("total_migrants"))
        .withColumn(
            "position",
            F.row_number().over(
                Window.orderBy(F.desc("total_migrants"), "origin_country")
            ),
        )
    )


def with_highlights(origins: DataFrame, top_n: int, peer: str) -> DataFrame:
    """Add each origin's share, and the page's KPIs computed using that origin's total as the minimum threshold."""
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy(F.desc("total_migrants")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_total = F.sum("total_migrants").over(cumulative_window)
    return origins.select(
        "*",
        (F.col("position") <= top_n).alias("in_top"),
        (F.lower("origin_country") == peer.lower()).alias("is_peer"),
        percent(
            "total_migrants", F.sum("total_migrants").over(global_window), otherwise=0.0
        ).alias("share"),
        F.count("*").over(cumulative_window).alias("countries_shown"),
        cumulative_total.alias("total_shown"),
        percent(
            F.max("total_migrants").over(global_window), cumulative_total, otherwise=0.0
        ).alias("leader_share"),
    )


def map_values(origins: DataFrame, min_total: int | None, log: bool) -> DataFrame:
    """Filter to origins at or above ``min_total`` and add the choropleth ``map_value``, optionally log-scaled."""
    filtered = (
        origins
        if min_total is None
        else origins.filter(F.col("total_migrants") >= min_total)
    )
    return filtered.withColumn(
        "map_value",
        log_scale("total_migrants") if log else F.col("total_migrants").cast("double"),
    )


def origin_statistics(
    warehouse: Warehouse, origins: DataFrame, years: YearRange | None
) -> DataFrame:
    """Return statistics with a non-null total for the given origins, from all sources."""
    countries = warehouse["countries"].join(
        origins, F.col("name") == F.col("origin_country")
    )
    return (
        filter_years(warehouse["global_statistics"], years)
        .filter(F.col("total_migrants").isNotNull())
        .join(
            countries.select("country_id", "origin_country", "position"), "country_id"
        )
        .select("id", "origin_country", "position", "year", "total_migrants", "source")
    )
