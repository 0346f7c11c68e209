"""Build the dimension tables: regions and countries, the static catalogs, and the risks derived from incidents."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda import vocabulary
from vereda.clean.catalogs import STATIC_KINDS
from vereda.concurrency import run_concurrently
from vereda.functions.codes import decode, allowed_or_default
from vereda.functions.text import trim_whitespace
from vereda.operators.dedup import flag_first, keep_first
from vereda.operators.frames import union_all
from vereda.operators.joins import lookup_join
from vereda.operators.numbering import assign_ids
from vereda.warehouse.model import (
    CATALOG_TABLES,
    MAX_NAME_LENGTHS,
    extract_logical_table,
)
from vereda.warehouse.schema import TABLES

# The loader truncates risk descriptions to this many characters.
MAX_RISK_LENGTH = 249


class Geography(NamedTuple):
    regions: DataFrame
    countries: DataFrame
    rejected: DataFrame


def _build_regions(countries_df: DataFrame) -> DataFrame:
    valid_df = countries_df.filter(F.length("region") <= MAX_NAME_LENGTHS["region"])
    names_df = valid_df.select(
        F.lower("region").alias("key"), F.col("region").alias("name"), "fetch_id"
    )
    return assign_ids(
        keep_first(names_df, ["key"], "fetch_id"), ["fetch_id"], "region_id"
    ).select("region_id", "name")


def _validate_countries(countries_df: DataFrame) -> DataFrame:
    """Assign each country a ``country_id`` or a rejection ``reason``, appending the home country if it is missing."""
    max_name_length, max_code_length = (
        TABLES["countries"].field(column).max_length for column in ("name", "iso_code")
    )
    has_valid_length = F.coalesce(
        (F.length("name") <= max_name_length) & (F.length("iso") <= max_code_length),
        F.lit(False),
    )
    validated_df = flag_first(
        countries_df.withColumn("fits", has_valid_length),
        ["fits", F.lower("name")],
        "fetch_id",
        "first",
    )
    validated_df = validated_df.withColumn(
        "reason", F.when(~F.col("fits"), "invalid").when(~F.col("first"), "duplicate")
    )
    is_home = (F.col("iso") == vocabulary.HOME_CODE) | (
        F.lower("name") == vocabulary.HOME_COUNTRY.lower()
    )
    # The aggregate is null for empty input, so the home country is not added in that case.
    missing_home_df = validated_df.agg(
        F.bool_or(F.col("reason").isNull() & is_home).alias("has_home")
    ).filter(~F.col("has_home"))
    home_df = missing_home_df.select(
        *map(
            F.lit,
            (vocabulary.HOME_CODE, vocabulary.HOME_COUNTRY, vocabulary.HOME_REGION),
        )
    )
    candidates_df = union_all([validated_df, home_df.toDF("iso", "name", "region")])
    return assign_ids(
        candidates_df,
        [F.asc_nulls_last("fetch_id")],
        "country_id",
        only=F.col("reason").isNull(),
    )


def geography(countries_df: DataFrame) -> Geography:
    """Build regions and countries for an empty warehouse from the cleaned country list, assigning ids in fetch order."""
    regions_df, validated_df = run_concurrently(
        countries_df.sparkSession,
        lambda: _build_regions(countries_df),
        lambda: _validate_countries(countries_df),
    )
    accepted_df = lookup_join(
        validated_df.filter(F.col("reason").isNull()),
        regions_df.toDF("region_id", "region"),
        "region",
    )
    return Geography(
        regions_df,
        accepted_df.select(
            "country_id", "name", F.col("iso").alias("iso_code"), "region_id"
        ),
        validated_df.filter(F.col("reason").isNotNull()).select(
            *countries_df.columns, "reason"
        ),
    )


def validate_catalog(entries_df: DataFrame) -> DataFrame:
    """Normalize the static catalog entries and assign each a ``new_id`` within its kind or a rejection ``reason``.

    The catalogs are small and maintained by hand, so one window partition per kind is enough to assign ids.
    """
    kind, name = F.col("kind"), F.col("name")
    normalized_df = entries_df.filter(kind.isin(*STATIC_KINDS)).withColumns(
        {
            "name": F.when(
                kind == "risk", trim_whitespace(name).substr(1, MAX_RISK_LENGTH)
            ).otherwise(trim_whitespace(name)),
            "type": F.coalesce(
                F.when(
                    kind == "risk",
                    allowed_or_default(
                        "type", vocabulary.RISK_TYPES, vocabulary.DEFAULT_RISK_TYPE
                    ),
                ),
                F.when(
                    kind == "impact",
                    allowed_or_default(
                        "type", vocabulary.IMPACT_TYPES, vocabulary.DEFAULT_IMPACT_TYPE
                    ),
                ),
            ),
        }
    )
    is_duplicate = (
        F.row_number().over(Window.partitionBy(kind, F.lower(name)).orderBy("entry_id"))
        > 1
    )
    reason = (
        F.when(kind == "period", F.when(F.col("year").isNull(), "invalid"))
        .when(
            name.isNull() | (F.length(name) > decode(kind, MAX_NAME_LENGTHS)), "invalid"
        )
        .when(kind.isin("level", "category") & is_duplicate, "duplicate")
    )
    is_valid = F.col("reason").isNull()
    new_id = F.when(
        is_valid,
        F.count_if(is_valid).over(Window.partitionBy(kind).orderBy("entry_id")),
    )
    validated_df = (
        normalized_df.repartition(kind)
        .withColumn("reason", reason)
        .withColumn("new_id", new_id)
    )
    categories_df = validated_df.filter(kind == "category").select(
        F.lit("motive"), "entry_id", "new_id"
    )
    with_category_df = lookup_join(
        validated_df,
        categories_df.toDF("kind", "parent_id", "category_id"),
        "kind",
        "parent_id",
    )
    return with_category_df.select(
        "kind", "new_id", "entry_id", "name", "type", "year", "category_id", "reason"
    )


def build_catalog_tables(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Build the six dimension tables from the accepted catalog entries."""
    accepted_df = validated_df.filter(F.col("reason").isNull()).withColumns(
        {"entry_id": F.col("new_id"), "parent_id": F.col("category_id")}
    )
    return {
        CATALOG_TABLES[kind]: extract_logical_table(accepted_df, CATALOG_TABLES[kind])
        for kind in STATIC_KINDS
    }


def build_new_risks(derived_risks_df: DataFrame, id_offset: int) -> DataFrame:
    """Build ``risks`` rows from derived risks, assigning ids in first-report order and keeping the full text as ``cause``."""
    return assign_ids(
        derived_risks_df, ["first_report_id"], "risk_id", id_offset
    ).select(
        "risk_id",
        F.substring("description", 1, MAX_RISK_LENGTH).alias("description"),
        "type",
        F.col("description").alias("cause"),
    )
