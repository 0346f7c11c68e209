"""Clean the reports of deaths and disappearances, and derive a risk catalog from their causes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.extract.files import INCIDENTS
from vereda.functions.numbers import to_integer_array, to_year
from vereda.functions.text import classify_by_keywords, trim_whitespace
from vereda.operators.frames import spread
from vereda.vocabulary import (
    DEFAULT_RISK_TYPE,
    FIRST_INCIDENT_YEAR,
    LAST_YEAR,
    RISK_KEYWORDS,
    UNKNOWN,
)

# Deduplication key: reports that match on all of these columns after normalization are the same incident.
INCIDENT_COLUMNS = list(INCIDENTS.headers)
COUNT_COLUMNS = (
    "dead",
    "missing",
    "dead_and_missing",
    "survivors",
    "females",
    "males",
    "children",
)
LABEL_COLUMNS = (
    "origin_region",
    "incident_region",
    "origin_country",
    "cause",
    "route",
    "geo_grouping",
)


def _in_year_range() -> Column:
    return to_year("incident_year").isin(*range(FIRST_INCIDENT_YEAR, LAST_YEAR + 1))


def rejection_reason() -> Column:
    """Return the reason a raw report is rejected before deduplication, or null if it is valid."""
    return F.when(to_year("incident_year").isNull(), "incomplete").when(
        ~_in_year_range(), "out_of_range"
    )


def _normalize_label(column: str) -> Column:
    trimmed = trim_whitespace(column)
    return F.when(trimmed != "nan", trimmed).otherwise(UNKNOWN)


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Filter reports to the study period, defaulting invalid counts to 0 and missing labels to ``Unknown``."""
    normalized_df = reports.filter(_in_year_range()).withColumns(
        {
            "incident_year": to_year("incident_year"),
            **{column: _normalize_label(column) for column in LABEL_COLUMNS},
        }
    )
    return spread(normalized_df, to_integer_array(COUNT_COLUMNS), COUNT_COLUMNS).fillna(
        0, COUNT_COLUMNS
    )


def deduplicate_incidents(reports: DataFrame) -> DataFrame:
    """Return one row per incident, with its lowest ``report_id`` and its report count in ``copies``."""
    grouped_df = (
        normalize_reports(reports)
        .groupBy(*INCIDENT_COLUMNS)
        .agg(F.min("report_id").alias("report_id"), F.count("*").alias("copies"))
    )
    return grouped_df.select("report_id", *INCIDENT_COLUMNS, "copies")


def derived_risks(incidents: DataFrame) -> DataFrame:
    """Return the distinct known causes of cleaned incidents, each with a keyword-based type and its first report id."""
    causes = (
        incidents.filter(~F.col("cause").isin("", UNKNOWN))
        .groupBy(F.col("cause").alias("description"))
        .agg(F.min("report_id").alias("first_report_id"))
    )
    risk_type = classify_by_keywords("description", RISK_KEYWORDS, DEFAULT_RISK_TYPE)
    return causes.select("description", risk_type.alias("type"), "first_report_id")
