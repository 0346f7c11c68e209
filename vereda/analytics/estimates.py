"""Metrics not stored in the warehouse: survey-weighted estimates, casualties, approximate aggregates and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.numbers import abs_integer, percent
from vereda.functions.survey import survey_labels, departure_year
from vereda.functions.text import find_terms
from vereda.vocabulary import ATOMIC_RISKS, RETURNED_STATUS_CODE, MIGRATION_STATUS_CODES
from vereda.warehouse.members import get_destination_names
from vereda.warehouse.model import Warehouse

OTHER_RISK = "Other"

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% tolerance is more than six standard errors.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MIN_TREND_YEARS = 3


def compute_weighted_estimates(survey_df: DataFrame) -> DataFrame:
    """Compute survey-weighted population estimates and return rates by year, destination and motive."""
    totals_by_code_df = (
        survey_df.filter((F.col("fac_hog") > 0) & departure_year().isNotNull())
        .groupBy("p4_8", "p4_7c", "p4_9", "cond_resid")
        .agg(F.count("*").alias("answers"), F.sum("fac_hog").alias("people"))
    )
    status = F.col("cond_resid")
    people = F.col("people")
    returned_total = F.sum(F.when(status == RETURNED_STATUS_CODE, people).otherwise(0))
    known_status_total = F.sum(F.when(status.isin(*MIGRATION_STATUS_CODES), people))
    labels = survey_labels()
    group_keys = [
        labels[name].alias(name) for name in ("destination_country", "motive")
    ]
    estimates_df = totals_by_code_df.groupBy(
        departure_year().alias("year"), *group_keys
    ).agg(
        F.sum("answers").alias("answers"),
        F.sum(people).alias("people"),
        percent(returned_total, known_status_total).alias("returned_pct"),
    )
    # The survey codebook has nine motives, so each window partition is small.
    share = percent(
        "people",
        F.sum("people").over(Window.partitionBy("year", "destination_country")),
    ).alias("share")
    return estimates_df.select(
        "year",
        "destination_country",
        "motive",
        "answers",
        "people",
        share,
        "returned_pct",
    )


def aggregate_route_casualties(incidents_df: DataFrame) -> DataFrame:
    """Aggregate incidents and casualties by route, year and atomic risk, with each risk's share of the route-year."""
    matched_risks = F.col("atoms")
    risks = F.when(F.size(matched_risks) > 0, matched_risks).otherwise(
        F.array(F.lit(OTHER_RISK))
    )
    # Also count every incident once under a null risk, so the same aggregation produces the share's denominator.
    casualties_df = (
        incidents_df.withColumn("atoms", find_terms("cause", ATOMIC_RISKS))
        .withColumn(
            "risk", F.explode(F.array_append(risks, F.lit(None).cast("string")))
        )
        .groupBy("route", "incident_year", "risk")
        .agg(F.count("*").alias("incidents"), F.sum("dead_and_missing").alias("toll"))
    )
    route_total = F.max(F.when(F.col("risk").isNull(), F.col("toll"))).over(
        Window.partitionBy("route", "incident_year")
    )
    return casualties_df.withColumn("toll_share", percent("toll", route_total)).filter(
        F.col("risk").isNotNull()
    )


def distinct_migrants(warehouse: Warehouse) -> DataFrame:
    """Count migrations and approximate distinct migrants by destination and year; a null year is the all-years total.

    A single pass builds a HyperLogLog sketch per destination and period. These are merged for the years and totals.
    """
    sketches_df = (
        warehouse["migrations"]
        .groupBy("destination_country_id", "period_id")
        .agg(
            F.count("*").alias("migrations"),
            F.hll_sketch_agg("migrant_id", SKETCH_PRECISION).alias("sketch"),
        )
        .join(get_destination_names(warehouse), "destination_country_id")
        .join(warehouse["periods"].dropna(), "period_id")
    )
    migration_count = F.sum("migrations")
    distinct_estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), migration_count
    )
    return (
        sketches_df.withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("destination_country", "year")
        .agg(
            migration_count.alias("migrations"),
            distinct_estimate.alias("distinct_migrants"),
        )
    )


def estimate_stock_quantiles(typed_stock_df: DataFrame) -> DataFrame:
    """Compute the exact count, minimum and maximum and the approximate quantiles of corridor sizes per year."""
    sizes_df = typed_stock_df.select("year", abs_integer("total").alias("size"))
    quantiles = F.percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY)
    yearly_df = sizes_df.groupBy("year").agg(
        F.count("size").alias("lines"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
    return yearly_df.dropna()


def forecast_linear_trend(series_df: DataFrame) -> DataFrame:
    """Fit a least-squares trend for each country with enough data and forecast the year after the series ends."""
    trends_df = series_df.groupBy("country").agg(
        F.count("*").alias("years"),
        F.regr_slope("total_migrants", "year").alias("slope"),
        F.avg("year").alias("mean_year"),
        F.avg("total_migrants").alias("mean_total"),
        F.max("year").alias("last_year"),
    )
    # There is one row per country, so the unpartitioned window is small.
    forecast_year = F.max("last_year").over(Window.partitionBy()) + 1
    forecast = F.greatest(
        F.col("mean_total") + F.col("slope") * (forecast_year - F.col("mean_year")),
        F.lit(0.0),
    )
    forecasts_df = trends_df.withColumns(
        {"forecast_year": forecast_year, "forecast": forecast}
    )
    return forecasts_df.filter(F.col("years") >= MIN_TREND_YEARS).drop(
        "mean_year", "mean_total", "last_year"
    )
