"""Analytics jobs that run on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from vereda.analytics import corridors, estimates, models, places, pyramids
from vereda.clean import incidents, stock
from vereda.clean.places import demographics
from vereda.extract.raw import build_extract
from vereda.reports.countries import country_series
from vereda.sources.tables import Tables
from vereda.warehouse.model import Warehouse


def _load_corridor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corridors.prepare_corridor_lines(Tables(spark, data_dir)["migrant_stock"])


def corridor_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net migrant stock between each pair of places per year."""
    return corridors.compute_balance(_load_corridor_lines(spark, data_dir))


def corridor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origins per destination and year, with their shares and percentage change over time."""
    return corridors.compute_growth(_load_corridor_lines(spark, data_dir))


def corridor_centrality(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each place's centrality from its direct and indirect inbound migration."""
    return corridors.compute_centrality(_load_corridor_lines(spark, data_dir), damping)


def suggest_country_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find place names in the migrant stock that match no country, and suggest fuzzy matches for them."""
    stock_lines = Tables(spark, data_dir)["migrant_stock"]
    return places.suggest_matches(
        stock_lines, Warehouse.open(spark, data_dir), max_distance
    )


def place_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alias table from the codes and names that the APIs use for the same place."""
    return places.build_alias_groups(
        places.extract_code_name_pairs(Tables(spark, data_dir)["api_responses"])
    )


def weighted_survey_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey-weighted population estimates per year, destination and motive."""
    return estimates.compute_weighted_estimates(
        Tables(spark, data_dir)["survey_answers"]
    )


def route_risk_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported incidents and casualties per route, year and atomic risk."""
    return estimates.aggregate_route_casualties(
        incidents.deduplicate_incidents(Tables(spark, data_dir)["incident_reports"])
    )


def approx_distinct_migrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct migrants per destination, by year and overall."""
    return estimates.distinct_migrants(Warehouse.open(spark, data_dir))


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of corridor stock per year."""
    return estimates.estimate_stock_quantiles(
        stock.cast_numeric_columns(Tables(spark, data_dir)["migrant_stock"])
    )


def forecast_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's total one year ahead from its linear trend."""
    return estimates.forecast_linear_trend(
        country_series(Warehouse.open(spark, data_dir))
    )


def predict_return(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022
) -> DataFrame:
    """Predict the return probability of recent emigrants with a model trained on earlier ones."""
    return models.predict_return_probabilities(
        Tables(spark, data_dir)["survey_answers"], last_training_year
    )


def impute_migrant_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and out-of-range ages from the migrant's sex, origin and socioeconomic level."""
    return models.impute_ages(Tables(spark, data_dir)["migrants"])


def cluster_destinations(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster destinations by their distribution of migration motives."""
    return models.assign_clusters(
        models.build_motive_profiles(Warehouse.open(spark, data_dir)), clusters
    )


def asylum_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly age and sex pyramid of asylum seekers, per origin and across all origins."""
    return pyramids.build_age_profile(
        demographics(
            build_extract(Tables(spark, data_dir)["api_responses"], "demographics")
        )
    )
