"""Schemas for the thirteen cleaned datasets, and the functions that build them from the raw extracts."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vereda.clean import incidents, places, statistics, stock, survey
from vereda.clean.catalogs import STATIC_KINDS
from vereda.concurrency import map_concurrently, run_concurrently
from vereda.extract.files import SURVEY_RENAMES
from vereda.extract.raw import build_schema_ddl
from vereda.extract.responses import DEMOGRAPHIC_COUNT_COLUMNS
from vereda.functions.numbers import WIDE_INTEGER_TYPE
from vereda.operators.frames import create_literal_df
from vereda.sources.tables import SCHEMAS
from vereda.storage.editions import Snapshot

log = logging.getLogger(__name__)

CLEAN_SCHEMAS = {
    "countries": "iso string, name string, region string, fetch_id bigint, fetches bigint",
    "statistics": """source string, iso string, country string, year int, total_migrants bigint,
        world_percentage decimal(5,2), copies bigint""",
    "stock": f"""line_id {WIDE_INTEGER_TYPE}, destination string, origin string, year int, total double, male double,
        female double""",
    "demographics": f"""year int, iso_origin string, origin string, destination string,
        {build_schema_ddl(DEMOGRAPHIC_COUNT_COLUMNS, "bigint")}, copies bigint""",
    "survey": f"""sex string, origin_country string, destination_country string, motive string, category string,
        year int, socioeconomic_level string, status string, first_answer_id {WIDE_INTEGER_TYPE}, answers bigint""",
    "incidents": f"""report_id {WIDE_INTEGER_TYPE}, incident_type string, incident_year int, reported_month string,
        {build_schema_ddl(incidents.COUNT_COLUMNS, "bigint")}, {build_schema_ddl(incidents.LABEL_COLUMNS, "string")}, copies bigint""",
    "derived_risks": f"description string, type string, first_report_id {WIDE_INTEGER_TYPE}",
    **dict.fromkeys(STATIC_KINDS, SCHEMAS["catalog_entries"]),
}

REMOVAL_REPORT_SCHEMA = "extract_name string, input_rows bigint, unusable bigint, repeated bigint, kept bigint"

# Columns that hold the number of raw rows merged into a deduplicated row.
_DUPLICATE_COUNT_COLUMNS = ("copies", "fetches", "answers")

# Extracts used only for the cleaned statistics, in the same order as ``statistics.SOURCES``.
_STATISTIC_EXTRACTS = ("net_migration", "wide_indicator", "population")

# Upper bound on the number of records in the largest file Spark can read.
_RECORDS_PER_FILE = 10**10


def as_source_table(extract: DataFrame, id_column: str) -> DataFrame:
    """Replace ``file_id`` and ``record_no`` with a single ``id_column`` that preserves their sort order."""
    row_id = F.col("file_id").cast(WIDE_INTEGER_TYPE) * _RECORDS_PER_FILE + F.col(
        "record_no"
    )
    return extract.select(row_id.alias(id_column), "*").drop("file_id", "record_no")


def stock_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    return stock.kept(as_source_table(raw["stock"], "line_id"))


def conform_raw_statistics(raw: Mapping[str, DataFrame]) -> DataFrame:
    return statistics.conform_sources(
        *(raw[name] for name in _STATISTIC_EXTRACTS), stock_lines(raw)
    )


def survey_profiles(raw: Mapping[str, DataFrame]) -> DataFrame:
    code_by_column = {column: code for code, column in SURVEY_RENAMES.items()}
    return survey.profiles(
        as_source_table(raw["survey"], "answer_id").withColumnsRenamed(code_by_column)
    )


def incident_reports(raw: Mapping[str, DataFrame]) -> DataFrame:
    return as_source_table(raw["incidents"], "report_id")


def read_clean(
    snapshot: Snapshot, names: Iterable[str] = tuple(CLEAN_SCHEMAS)
) -> dict[str, DataFrame]:
    return map_concurrently(
        snapshot.spark, names, lambda name: snapshot.csv(name, CLEAN_SCHEMAS[name])
    )


def save_clean(
    snapshot: Snapshot, name: str, rows: DataFrame, **extra_metrics: Column
) -> dict[str, int]:
    """Write a cleaned dataset as CSV. Log and return the ``kept`` and ``repeated`` row counts and any extra metrics."""
    copies = next(
        (
            F.col(column)
            for column in _DUPLICATE_COUNT_COLUMNS
            if column in rows.columns
        ),
        F.lit(1),
    )
    metrics = {
        "kept": F.count("*"),
        "repeated": F.coalesce(F.sum(copies - 1), F.lit(0)),
        **extra_metrics,
    }
    observation = Observation()
    snapshot.write(
        csv={
            name: rows.observe(
                observation,
                *(expr.alias(metric_name) for metric_name, expr in metrics.items()),
            )
        }
    )
    log.info("%s: %s", name, observation.get)
    return observation.get


class _ObservedExtracts:
    """Raw extracts with observations attached to count input rows during cleaning."""

    def __init__(self, raw: Mapping[str, DataFrame], *names: str):
        self._unobserved = raw
        self._observations = {name: Observation() for name in names}
        self.raw = {
            **raw,
            **{
                name: raw[name].observe(observation, F.count("*"))
                for name, observation in self._observations.items()
            },
        }

    def report(self, name: str, repeated: int, kept: int) -> tuple:
        """Build a removal report row. Recount if no rows were kept, as Spark may prune an empty plan and its observation."""
        (input_count,) = (
            self._observations[name].get.values()
            if kept
            else [self._unobserved[name].count()]
        )
        return name, input_count, input_count - repeated - kept, repeated, kept


def write_clean(
    snapshot: Snapshot, raw: Mapping[str, DataFrame], catalog: DataFrame
) -> None:
    """Write the thirteen cleaned datasets as CSV, plus a ``removal_report`` covering all eight extracts."""
    spark = catalog.sparkSession
    cleaners = {
        "incidents": lambda extracts: incidents.deduplicate_incidents(
            incident_reports(extracts)
        ),
        "demographics": lambda extracts: places.demographics(extracts["demographics"]),
        "survey": survey_profiles,
        "stock": stock_lines,
        "countries": lambda extracts: places.countries(extracts["countries"]),
    }

    def clean_extract(name: str) -> tuple:
        observed = _ObservedExtracts(raw, name)
        return observed.report(
            name, **save_clean(snapshot, name, cleaners[name](observed.raw))
        )

    def clean_statistics() -> list[tuple]:
        observed = _ObservedExtracts(raw, *_STATISTIC_EXTRACTS)
        metrics = {}
        for name, source in zip(_STATISTIC_EXTRACTS, statistics.SOURCES):
            copies = F.when(F.col("source") == source, F.col("copies"))
            metrics |= {
                f"{name}_repeated": F.coalesce(F.sum(copies - 1), F.lit(0)),
                f"{name}_kept": F.count(copies),
            }
        counts = save_clean(
            snapshot,
            "statistics",
            statistics.deduplicate_statistics(conform_raw_statistics(observed.raw)),
            **metrics,
        )
        return [
            observed.report(name, counts[f"{name}_repeated"], counts[f"{name}_kept"])
            for name in _STATISTIC_EXTRACTS
        ]

    removals, statistics_removals, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, cleaners, clean_extract),
        clean_statistics,
        lambda: snapshot.write(
            csv={kind: catalog.filter(F.col("kind") == kind) for kind in STATIC_KINDS}
        ),
    )
    risks = incidents.derived_risks(
        snapshot.csv("incidents", CLEAN_SCHEMAS["incidents"])
    )
    report = create_literal_df(
        spark, [*removals.values(), *statistics_removals], REMOVAL_REPORT_SCHEMA
    )
    snapshot.write(csv={"derived_risks": risks, "removal_report": report})
