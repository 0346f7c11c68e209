"""Cleaning jobs. Each writes its output as CSV under ``out_dir``, logs the duplicate count and returns the rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.clean import incidents, places, removals, statistics, stock, survey
from vereda.clean.outputs import save_clean
from vereda.concurrency import map_concurrently
from vereda.extract.raw import build_extract
from vereda.sources.tables import Tables
from vereda.storage.editions import new_edition


def _write_and_reload(
    name: str, rows: DataFrame, out_dir: str | None, **extra_metrics: Column
) -> DataFrame:
    with new_edition(rows.sparkSession, out_dir) as snapshot:
        save_clean(snapshot, name, rows, **extra_metrics)
    return snapshot.csv(name, rows.schema).drop("copies")


def clean_countries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize the fetched countries and deduplicate them by ISO code."""
    rows = places.countries(
        build_extract(Tables(spark, data_dir)["api_responses"], "countries"), renames
    )
    return _write_and_reload("countries", rows, out_dir)


def clean_demographics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep asylum demographics with a positive total and deduplicate them by origin code and year."""
    rows = places.demographics(
        build_extract(Tables(spark, data_dir)["api_responses"], "demographics")
    )
    return _write_and_reload("demographics", rows, out_dir)


def clean_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge country statistics from four sources, deduplicate them and add each row's share of the world total."""
    source_counts = {
        source: F.count_if(F.col("source") == source) for source in statistics.SOURCES
    }
    rows = statistics.build_from_tables(Tables(spark, data_dir))
    return _write_and_reload("statistics", rows, out_dir, **source_counts)


def clean_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast the numeric migrant stock columns and keep the complete rows in the study period."""
    return _write_and_reload(
        "stock",
        stock.kept(
            stock.cast_numeric_columns(Tables(spark, data_dir)["migrant_stock"])
        ),
        out_dir,
    )


def clean_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, merge: bool = True
) -> DataFrame:
    """Decode the survey answers in the study period, deduplicating them by profile if ``merge`` is true."""
    answers = Tables(spark, data_dir)["survey_answers"]
    rows = (
        survey.profiles(answers) if merge else survey.build_individual_profiles(answers)
    )
    return _write_and_reload("survey", rows, out_dir)


def clean_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast, trim and deduplicate the incident reports in the study period."""
    rows = incidents.deduplicate_incidents(Tables(spark, data_dir)["incident_reports"])
    return _write_and_reload("incidents", rows, out_dir)


def derive_risks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive one risk per distinct cause of death, classified by keyword."""
    rows = incidents.derived_risks(
        incidents.normalize_reports(Tables(spark, data_dir)["incident_reports"])
    )
    return _write_and_reload("derived_risks", rows, out_dir)


def cleaning_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the stock, survey and incident rows removed by cleaning, and return a row count reconciliation."""
    tables = Tables(spark, data_dir)
    with new_edition(spark, out_dir) as snapshot:

        def save_removed(feed: str) -> DataFrame:
            table, get_removed_rows = removals.FEEDS[feed]
            rows = get_removed_rows(tables[table])
            snapshot.write(tables={f"removed_{feed}": rows})
            return snapshot.table(f"removed_{feed}", rows.schema)

        removed_by_feed = map_concurrently(spark, removals.FEEDS, save_removed)
    return removals.reconcile_row_counts(
        {feed: tables[table] for feed, (table, _) in removals.FEEDS.items()},
        removed_by_feed,
    )
