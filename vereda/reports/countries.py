"""Country comparison reports derived from a time series with one row per country and year.

Only ``country_series`` scans the statistics table. Downstream DataFrames have at most countries x years rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.numbers import log_scale, percent
from vereda.functions.text import mentions
from vereda.vocabulary import FIRST_YEAR, LAST_YEAR
from vereda.warehouse.model import Warehouse

YearRange = tuple[int, int]

# Any country whose name contains this substring (case-insensitive) is a focus country.
DEFAULT_FOCUS = "mex"
DEFAULT_PEER_COUNT = 3
DEFAULT_TOP_N = 10


def filter_years(df: DataFrame, years: YearRange | None) -> DataFrame:
    """Filter to an inclusive year range, or return all rows if ``years`` is None."""
    return df if years is None else df.filter(F.col("year").between(*years))


def keep_largest_statistic(statistics: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate statistics by key, keeping the largest non-null total and breaking ties by lowest id."""
    sort_key = F.struct("total_migrants", F.bitwise_not("id"))
    detail_aggs = [
        F.max_by(column, sort_key).alias(column)
        for column in ("world_percentage", "source", "id")
    ]
    non_null = statistics.filter(F.col("total_migrants").isNotNull())
    return non_null.groupBy(*keys).agg(
        F.max("total_migrants").alias("total_migrants"), *detail_aggs
    )


def country_series(warehouse: Warehouse) -> DataFrame:
    """Return one row per country name and year, keeping the largest total when sources conflict."""
    country_names = warehouse["countries"].select(
        "country_id", F.col("name").alias("country")
    )
    per_country = keep_largest_statistic(
        warehouse["global_statistics"], "country_id", "year"
    ).join(country_names, "country_id")
    return keep_largest_statistic(per_country, "country", "year").drop("id")


def yearly_ranking(series: DataFrame) -> DataFrame:
    """Add each country's rank and share within the year, and its log-scaled total."""
    year_window = Window.partitionBy("year")
    return series.select(
        "*",
        F.row_number()
        .over(year_window.orderBy(F.desc("total_migrants"), "country"))
        .alias("position"),
        F.count("*").over(year_window).alias("countries_ranked"),
        percent(
            "total_migrants", F.sum("total_migrants").over(year_window), otherwise=0.0
        ).alias("share"),
        log_scale("total_migrants").alias("log_value"),
    )


def top_n_by_year(series: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` countries by total migrants for each year."""
    top_n = yearly_ranking(series).filter(F.col("position") <= n)
    return top_n.select("year", "position", "country", "total_migrants")


def _positive_or_null(value: Column) -> Column:
    return F.when(value > 0, value)


def focus_overview(series: DataFrame, focus: str) -> DataFrame:
    """Return the year range, the focus country's total, and its share in its latest year with a positive total."""
    focus_total = F.when(mentions("country", focus), F.col("total_migrants"))
    yearly_totals = series.groupBy("year").agg(
        F.sum(focus_total).alias("focus_sum"),
        F.max(focus_total).alias("focus_best"),
        F.sum("total_migrants").alias("world"),
    )
    sort_key = F.struct(_positive_or_null(F.col("focus_best")).isNotNull(), "year")
    overview = yearly_totals.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.coalesce(F.sum(_positive_or_null(F.col("focus_sum"))), F.lit(0)).alias(
            "cumulative_total"
        ),
        F.max_by("year", sort_key).alias("default_year"),
        F.max_by(percent("focus_best", "world", otherwise=0.0), sort_key).alias(
            "default_share"
        ),
    )
    country_count = series.agg(F.count_distinct("country")).scalar().alias("countries")
    return overview.filter(F.col("first_year").isNotNull()).select(
        "first_year",
        "last_year",
        country_count,
        "cumulative_total",
        "default_year",
        "default_share",
    )


def focus_by_year(series: DataFrame, focus: str) -> DataFrame:
    """Return each year's top-ranked focus country, if its total is positive, and the sum over all focus countries."""
    year_window = Window.partitionBy("year")
    focus_rows = yearly_ranking(series).filter(mentions("country", focus))
    return (
        focus_rows.withColumn(
            "trend_total", _positive_or_null(F.sum("total_migrants").over(year_window))
        )
        .withColumn("best_position", F.min("position").over(year_window))
        .filter(
            (F.col("position") == F.col("best_position"))
            & (F.col("total_migrants") > 0)
        )
        .select(
            "year",
            "country",
            "total_migrants",
            "position",
            "countries_ranked",
            "share",
            "trend_total",
        )
    )


def focus_and_peers(
    series: DataFrame, focus: str, peers: Sequence[str] | None, peer_count: int
) -> DataFrame:
    """Filter to the focus country and ``peers``, which default to the top ``peer_count`` other countries by total."""
    country_totals = series.groupBy(
        "country", mentions("country", focus).alias("is_focus")
    ).agg(F.max("total_migrants").alias("peak"), F.sum("total_migrants").alias("total"))
    is_focus = F.col("is_focus")
    sort_key = F.when(is_focus, F.col("peak")).otherwise(F.col("total"))
    ranked = country_totals.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("is_focus").orderBy(sort_key.desc(), "country")
        ),
    )
    is_peer = (
        F.col("place") <= peer_count
        if peers is None
        else F.col("country").isin(list(peers))
    )
    selected = ranked.filter(F.when(is_focus, F.col("place") == 1).otherwise(is_peer))
    return series.join(selected, "country").select(
        "country", "year", "total_migrants", "is_focus"
    )


def pivot_by_year(
    series: DataFrame, key: str, years: YearRange = (FIRST_YEAR, LAST_YEAR)
) -> DataFrame:
    """Pivot to one row per key and one column per year (e.g. ``y2015``), filling missing values with 0."""
    year_aggs = [
        F.coalesce(
            F.sum(F.when(F.col("year") == year, F.col("total_migrants"))), F.lit(0)
        ).alias(f"y{year}")
        for year in range(years[0], years[1] + 1)
    ]
    return filter_years(series, years).groupBy(key).agg(*year_aggs)


def summary(series: DataFrame, key: str) -> DataFrame:
    """Compute the total, truncated mean, earliest peak, mean world share and first-to-last-year growth per key."""
    first_total = F.min_by("total_migrants", "year")
    last_total = F.max_by("total_migrants", "year")
    return series.groupBy(key).agg(
        F.count("*").alias("years"),
        F.sum("total_migrants").alias("total_migrants"),
        F.call_function("div", F.sum("total_migrants"), F.count("*")).alias(
            "mean_migrants"
        ),
        F.max("total_migrants").alias("peak_migrants"),
        F.max_by("year", F.struct("total_migrants", F.bitwise_not("year"))).alias(
            "peak_year"
        ),
        (
            F.coalesce(F.sum("world_percentage"), F.lit(0)).cast("double")
            / F.count("*")
        ).alias("mean_share"),
        percent(last_total - first_total, first_total, otherwise=0.0).alias(
            "growth_pct"
        ),
    )
