"""Match clean statistics to countries and build the ``global_statistics`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.functions.text import normalize_code, normalize_name
from vereda.operators.frames import union_tagged
from vereda.operators.joins import lookup_join
from vereda.operators.numbering import assign_ids
from vereda.vocabulary import ASYLUM_SOURCE, GENERAL_SOURCE
from vereda.warehouse.members import build_country_lookup, build_id_lookup
from vereda.warehouse.model import Warehouse
from vereda.warehouse.schema import TABLES

FEED_KEY = ["feed", "iso", "country", "year"]

# The only demographics columns that the warehouse uses.
ASYLUM_COLUMNS = ["iso_origin", "origin", "year", "total"]


def union_statistic_feeds(
    statistics_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Union clean statistics and demographics into one schema, with the input ``feed`` and the ``source`` to store."""
    columns = [*FEED_KEY, "total_migrants", "world_percentage"]
    general_df = statistics_df.withColumnRenamed("source", "feed").select(*columns)
    asylum_df = demographics_df.select(
        F.lit(ASYLUM_SOURCE), *ASYLUM_COLUMNS, F.lit(0).cast("decimal(5,2)")
    ).toDF(*columns)
    return union_tagged(
        {GENERAL_SOURCE: general_df, ASYLUM_SOURCE: asylum_df}, "source"
    ).select(*columns, "source")


def _resolve_country_aliases(
    aliases_df: DataFrame, code_lookup_df: DataFrame, name_lookup_df: DataFrame
) -> DataFrame:
    """Map each code to the country of its alias group. A group matching several countries is ambiguous and maps to null."""
    lookup_df = union_tagged(
        {"code": code_lookup_df, "name": name_lookup_df}, "alias_kind"
    ).withColumnRenamed("label", "alias")
    grouped_matches = aliases_df.join(lookup_df, ["alias_kind", "alias"]).groupBy(
        "group_code"
    )
    group_country_df = grouped_matches.agg(
        F.when(F.min("member_id") == F.max("member_id"), F.max("member_id")).alias(
            "member_id"
        )
    )
    return lookup_join(
        aliases_df.filter(F.col("alias_kind") == "code"), group_country_df, "group_code"
    ).select("alias", "member_id")


def with_country_id(
    statistics_df: DataFrame, warehouse: Warehouse, aliases_df: DataFrame | None = None
) -> DataFrame:
    """Add ``country_id`` and ``matched_by``, which in order of precedence is ``code``, ``name``, ``alias`` or ``none``.

    Each lookup is a separate equi-join, because a single join on "code or name" would compare every pair of rows.
    ``aliases_df`` is an optional table in the format returned by ``analytics.places.build_alias_groups``.
    """
    code_lookup_df = build_id_lookup(
        warehouse["countries"], F.nullif(normalize_code("iso_code"), F.lit(""))
    )
    name_lookup_df = build_country_lookup(warehouse)
    lookups = {"code": ("iso", code_lookup_df), "name": ("name", name_lookup_df)}
    if aliases_df is not None:
        lookups["alias"] = (
            "iso",
            _resolve_country_aliases(aliases_df, code_lookup_df, name_lookup_df),
        )
    matched_df = statistics_df.withColumn("name", normalize_name("country"))
    for method, (join_key, lookup_df) in lookups.items():
        matched_df = lookup_join(
            matched_df, lookup_df.toDF(join_key, f"by_{method}"), join_key
        )
    matched_by = F.coalesce(
        *(F.when(F.col(f"by_{method}").isNotNull(), method) for method in lookups),
        F.lit("none"),
    )
    country_id = F.coalesce(*(f"by_{method}" for method in lookups))
    return matched_df.select(
        *statistics_df.columns,
        country_id.alias("country_id"),
        matched_by.alias("matched_by"),
    )


def with_new_ids(matched_df: DataFrame, after: int) -> DataFrame:
    """Assign an ``id`` to each row that matched a country."""
    return assign_ids(
        matched_df, FEED_KEY, "id", after, only=F.col("country_id").isNotNull()
    )


def select_statistic_rows(numbered_df: DataFrame) -> DataFrame:
    return numbered_df.filter(F.col("country_id").isNotNull()).select(
        *TABLES["global_statistics"].columns
    )


def build_match_report(matched_df: DataFrame) -> DataFrame:
    """Count the loaded and unmatched rows per feed."""
    unmatched_count = F.count_if(F.col("country_id").isNull())
    return matched_df.groupBy("feed").agg(
        F.count("country_id").alias("loaded"), unmatched_count.alias("unmatched")
    )


def select_feed_records(numbered_df: DataFrame) -> DataFrame:
    """Return the feed of each loaded statistic whose feed cannot be inferred from its source."""
    general_df = numbered_df.filter(
        F.col("id").isNotNull() & (F.col("source") == GENERAL_SOURCE)
    )
    return general_df.select(F.col("id").alias("statistic_id"), "feed")
