"""Parse the five CSV feeds. Every row records its source position in ``file_id`` and ``record_no``.

Each function takes the file blocks of a single feed, as produced by ``deliveries.split_into_blocks``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.numbers import (
    to_grouped_number,
    to_rounded_integer,
    to_number,
    to_whole,
    to_integer_array,
    to_year,
)
from vereda.functions.survey import SURVEY_CODES, survey_labels
from vereda.operators.frames import spread, filter_without_pushdown
from vereda.sources.deliveries import Feed, field_at, classify_file
from vereda.vocabulary import INDICATOR_YEARS, NET_MIGRATION_SERIES

STOCK = Feed(
    "stock",
    {
        name.lower(): name
        for name in ("Destination", "Origin", "Year", "Total", "Male", "Female")
    },
    required=True,
)
POPULATION = Feed(
    "population",
    {
        "country": "country",
        "year": "year",
        "population": "population",
        "net_migration": "netMigration",
    },
    required=True,
)
INCIDENTS = Feed(
    "incidents",
    {
        "incident_type": "Incident Type",
        "incident_year": "Incident year",
        "reported_month": "Reported Month",
        "origin_region": "Region of Origin",
        "incident_region": "Region of Incident",
        "origin_country": "Country of Origin",
        "dead": "Number of Dead",
        "missing": "Minimum Estimated Number of Missing",
        "dead_and_missing": "Total Number of Dead and Missing",
        "survivors": "Number of Survivors",
        "females": "Number of Females",
        "males": "Number of Males",
        "children": "Number of Children",
        "cause": "Cause of Death",
        "route": "Migration route",
        "geo_grouping": "UNSD Geographical Grouping",
    },
)
INDICATOR = Feed(
    "indicator",
    {"country": "country name", "iso": "country code", "series": "series code"},
    required=True,
    loose=True,
)
SURVEY = Feed("survey", {code: code for code in SURVEY_CODES})
FEEDS = (STOCK, POPULATION, INCIDENTS, INDICATOR, SURVEY)

# Survey question codes that get a descriptive column name in the extract.
SURVEY_RENAMES = {
    "p4_5c": "origin_country_code",
    "p4_7c": "destination_country_code",
    "p4_8": "year",
    "p4_10_2": "year_return",
}


def stock(blocks: DataFrame) -> DataFrame:
    """Extract migrant stock by origin and destination, parsing counts that contain thousands separators."""
    count_cols = [
        to_grouped_number(col_name).alias(col_name)
        for col_name in ("total", "male", "female")
    ]
    records_df = STOCK.records(blocks)
    return records_df.select(
        "file_id",
        "record_no",
        "destination",
        "origin",
        to_year("year").alias("year"),
        *count_cols,
    )


def population(blocks: DataFrame) -> DataFrame:
    """Extract population and net migration per country and year."""
    return POPULATION.records(blocks).select(
        "file_id",
        "record_no",
        "country",
        to_year("year").alias("year"),
        to_whole("population").alias("population"),
        to_number("net_migration").alias("net_migration"),
    )


def incidents(blocks: DataFrame) -> DataFrame:
    """Extract incidents as strings, dropping records with more fields than the header as they may be misaligned."""
    records_df = INCIDENTS.records(blocks, header_fields=F.array_size)
    valid_df = filter_without_pushdown(
        records_df, F.size("fields") <= F.col("header_fields")
    )
    return valid_df.select("file_id", "record_no", *INCIDENTS.headers)


def _year_columns(header: Column) -> Column:
    """Return the index and year of each column whose name contains one of ``INDICATOR_YEARS``, skipping repeated names."""

    def parse_year_column(name: Column, index: Column) -> Column:
        year = F.regexp_extract(name, "[0-9]{4}", 0).try_cast("int")
        has_indicator_year = name.rlike("|".join(map(str, INDICATOR_YEARS)))
        is_first = F.array_position(header, name) == index + 1
        return F.when(
            has_indicator_year & is_first,
            F.struct(index.alias("place"), year.alias("year")),
        )

    return F.array_compact(F.transform(header, parse_year_column))


def wide_indicator(blocks: DataFrame, series: str = NET_MIGRATION_SERIES) -> DataFrame:
    """Unpivot one indicator series from a column per year to a row per country and year."""
    records_df = INDICATOR.records(blocks, year_columns=_year_columns)
    exploded_df = records_df.select(
        "*", F.inline(F.when(F.col("series") == series, F.col("year_columns")))
    )
    values_df = exploded_df.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "record_no",
        "country",
        "iso",
        "year",
        to_rounded_integer(field_at(F.col("place"))).alias("net_migration"),
    )
    return filter_without_pushdown(values_df, F.col("net_migration").isNotNull())


def survey(blocks: DataFrame) -> DataFrame:
    """Extract survey answers as integer codes and their decoded labels."""
    records_df = SURVEY.records(blocks).select("file_id", "record_no", *SURVEY_CODES)
    answers_df = spread(
        records_df, to_integer_array(SURVEY_CODES).try_cast("array<int>"), SURVEY_CODES
    )
    return answers_df.withColumns(survey_labels()).withColumnsRenamed(SURVEY_RENAMES)


def unusable_files(
    blocks: DataFrame, feed: Feed, series: str = NET_MIGRATION_SERIES
) -> DataFrame:
    """Return the files of a feed from which no rows can be extracted, each with a ``reason``."""
    classified_df = blocks.withColumn("reason", classify_file(feed))
    if feed is INDICATOR:
        has_series = F.bool_or(
            F.col("block").rlike(rf'[,\n"]{re.escape(series)}(?:[,\r\n"]|\z)')
        ).alias("has_series")
        reason = F.when(
            (F.col("reason") == "ok") & ~F.col("has_series"), "missing_series"
        ).otherwise(F.col("reason"))
        files_df = (
            classified_df.groupBy("file_id", "path", "reason")
            .agg(has_series)
            .withColumn("reason", reason)
        )
    else:
        files_df = classified_df.filter(F.col("first_record") == 0)
    return filter_without_pushdown(
        files_df.select("file_id", "path", "reason"), F.col("reason") != "ok"
    )
