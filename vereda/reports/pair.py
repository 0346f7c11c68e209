"""Compare two countries, labeled as the ``focus`` and ``peer`` sides.

Statistics are filtered to the pair and reduced to one row per side and year before any window function runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.numbers import (
    WIDE_INTEGER_TYPE,
    percent,
    percent_change,
    rounded_quotient,
)
from vereda.functions.text import mentions
from vereda.operators.frames import create_literal_df, union_all
from vereda.reports.countries import YearRange, filter_years, keep_largest_statistic
from vereda.warehouse.model import Warehouse

MIN_BUBBLE_SIZE = 0.01


def pair_statistics(
    warehouse: Warehouse, focus: str, peer: str, years: YearRange | None
) -> DataFrame:
    """Return statistics with a non-null total for country names containing ``focus`` or ``peer``, tagged by side."""
    sides = F.array(
        F.when(mentions("name", focus), "focus"), F.when(mentions("name", peer), "peer")
    )
    pair_countries = (
        warehouse["countries"]
        .select("country_id", F.explode(sides).alias("side"))
        .dropna()
    )
    statistics = filter_years(warehouse["global_statistics"], years).filter(
        F.col("total_migrants").isNotNull()
    )
    return statistics.join(pair_countries, "country_id")


def pair_series(statistics: DataFrame) -> DataFrame:
    """Deduplicate by side and year, keeping the row with the largest total."""
    return (
        keep_largest_statistic(statistics, "side", "year")
        .drop("id", "source")
        .fillna({"world_percentage": 0})
    )


def _total_for_side(side: str) -> Column:
    return F.when(F.col("side") == side, F.col("total_migrants"))


def _coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def asylum_total_subquery(asylum_df: DataFrame, country: str) -> Column:
    """Return a scalar subquery for the total asylum seekers from the named country across all years."""
    country_df = asylum_df.filter(F.lower("origin_country") == country.lower())
    return country_df.agg(_coalesce_zero(F.sum("total_migrants"))).scalar()


def _pad_year_range(statistics: DataFrame, years: YearRange | None) -> DataFrame:
    """Add a row with a null side for each bound of ``years``, so the bounds are included even without data."""
    if years is None:
        return statistics
    return union_all(
        [statistics, create_literal_df(statistics.sparkSession, zip(years), "year int")]
    )


def headline(
    statistics: DataFrame, peer_arrivals: Column, years: YearRange | None = None
) -> DataFrame:
    """Return the pair's totals, ratio and shares: one row summing each year's sources and one taking their maximum.

    The comparison covers ``years`` if given, otherwise the first through the last reported year.
    """
    statistics = _pad_year_range(statistics, years)
    agg_structs = [
        F.struct(
            F.lit(name).alias("combine"),
            *(agg_fn(_total_for_side(side)).alias(side) for side in ("focus", "peer"))
        )
        for name, agg_fn in {"sum": F.sum, "largest": F.max}.items()
    ]
    yearly_df = (
        statistics.groupBy("year")
        .agg(F.array(*agg_structs).alias("readings"))
        .select("year", F.inline("readings"))
    )
    focus_total = F.sum("focus")
    peer_total = F.sum("peer")
    yearly_share = percent(
        _coalesce_zero("focus"), _coalesce_zero("focus") + _coalesce_zero("peer")
    )
    totals = yearly_df.groupBy("combine").agg(
        focus_total.alias("focus_total"),
        peer_total.alias("peer_total"),
        F.when(peer_total > focus_total, "peer").otherwise("focus").alias("larger"),
        F.try_divide(focus_total, peer_total).alias("ratio"),
        percent(focus_total, focus_total + peer_total).alias("focus_share"),
        F.max_by(yearly_share, "year").alias("last_year_focus_share"),
        (F.max("year") - F.min("year") + 1).alias("years_compared"),
    )
    return totals.dropna(subset=["focus_total", "peer_total"]).withColumn(
        "peer_arrivals", peer_arrivals
    )


def evolution(series: DataFrame) -> DataFrame:
    """Return each side's yearly volume and world share, their running totals, and the change from its previous row."""
    running_window = Window.partitionBy("side").orderBy("year")
    share = F.col("world_percentage").cast("double")
    return series.select(
        "side",
        "year",
        "total_migrants",
        share.alias("world_percentage"),
        F.sum("total_migrants").over(running_window).alias("running_total"),
        F.sum("world_percentage")
        .over(running_window)
        .cast("double")
        .alias("running_share"),
        F.greatest(share, F.lit(MIN_BUBBLE_SIZE)).alias("bubble_size"),
        percent_change(
            "total_migrants", F.lag("total_migrants").over(running_window)
        ).alias("change_pct"),
    )


def yearly_gap(statistics: DataFrame, years: YearRange | None = None) -> DataFrame:
    """Return both sides' totals and their difference for each year, filling missing years with 0.

    Covers ``years`` if given, otherwise the first through the last reported year. Empty if either side has no data.
    """
    statistics = _pad_year_range(statistics, years)
    yearly_df = statistics.groupBy("year").agg(
        *(F.max(_total_for_side(side)).alias(side) for side in ("focus", "peer"))
    )
    # With one row per year, unpartitioned windows are cheap. Each row's range includes the missing years after it.
    global_window = Window.partitionBy()
    ranges_df = yearly_df.select(
        "*",
        F.coalesce(F.lead("year").over(Window.orderBy("year")) - 1, "year").alias(
            "until"
        ),
        F.least(
            F.count("focus").over(global_window), F.count("peer").over(global_window)
        ).alias("fewest_years"),
    )
    filled_df = ranges_df.filter(F.col("fewest_years") > 0).withColumn(
        "each_year", F.explode(F.sequence("year", "until"))
    )
    is_reported = (F.col("each_year") == F.col("year")) & F.coalesce(
        "focus", "peer"
    ).isNotNull()
    focus_value, peer_value = (
        _coalesce_zero(F.when(is_reported, F.col(side))) for side in ("focus", "peer")
    )
    return filled_df.select(
        F.col("each_year").alias("year"),
        focus_value.alias("focus_value"),
        peer_value.alias("peer_value"),
        (focus_value - peer_value).alias("gap"),
        is_reported.alias("reported"),
    )


def risk_profile(
    statistics: DataFrame, risk_totals: DataFrame, scaled: bool
) -> DataFrame:
    """Return cases per atomic risk. The peer reuses the focus counts, scaled to its volume if ``scaled``."""
    totals = statistics.agg(
        F.struct(
            *(
                _coalesce_zero(F.sum(_total_for_side(side))).alias(side)
                for side in ("focus", "peer")
            )
        )
    )
    cases = F.col("cases")
    scaled_cases = rounded_quotient(
        cases.cast(WIDE_INTEGER_TYPE) * F.col("totals.peer"), "totals.focus"
    ).cast("bigint")
    peer_cases = F.coalesce(scaled_cases, cases) if scaled else cases
    with_totals = risk_totals.withColumn("totals", totals.scalar())
    return with_totals.select(
        "risk", cases.alias("focus_cases"), peer_cases.alias("peer_cases")
    )
