"""Fuzzy matches and aliases to support the country lookup, which drops names and codes with no exact match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.extract.raw import build_extracts
from vereda.functions.text import normalize_code, normalize_name
from vereda.operators.components import connected_components
from vereda.operators.frames import union_all
from vereda.operators.joins import lookup_join
from vereda.operators.near_matches import fuzzy_join
from vereda.storage.scratch import stage
from vereda.warehouse.members import build_country_lookup
from vereda.warehouse.model import Warehouse


def suggest_matches(
    stock_df: DataFrame, warehouse: Warehouse, max_distance: int
) -> DataFrame:
    """Return unmatched place names with their mention counts and the closest country within ``max_distance`` edits."""
    raw_counts_df = (
        stock_df.select(F.explode(F.array("origin", "destination")).alias("name"))
        .groupBy("name")
        .count()
    )
    name_counts_df = raw_counts_df.groupBy(normalize_name("name").alias("name")).agg(
        F.sum("count").alias("mentions")
    )
    countries_df = build_country_lookup(warehouse)
    unmatched_df = (
        stage(name_counts_df)
        .filter(F.col("name") != "")
        .join(countries_df, F.col("name") == F.col("label"), "anti")
    )
    closest_id = F.max_by("member_id", F.struct(-F.col("distance"), "member_id"))
    suggestions_df = (
        fuzzy_join(unmatched_df, "name", countries_df, "label", max_distance)
        .groupBy("name")
        .agg(closest_id.alias("country_id"), F.min("distance").alias("distance"))
    )
    return unmatched_df.join(suggestions_df, "name", "left")


def extract_code_name_pairs(responses_df: DataFrame) -> DataFrame:
    """Return the distinct normalized ``code`` and ``name`` pairs found in API requests and responses."""
    extracts = build_extracts(
        {"api_responses": responses_df}, ["countries", "net_migration", "demographics"]
    )
    source_dfs = [
        extracts["countries"].select("iso", "name"),
        extracts["net_migration"].select("iso", "country"),
        extracts["demographics"].select("iso_origin", "origin"),
        responses_df.select("request_key", "request_name"),
    ]
    pairs_df = union_all(df.toDF("code", "name") for df in source_dfs)
    normalized_df = pairs_df.select(
        normalize_code("code").alias("code"), normalize_name("name").alias("name")
    )
    return normalized_df.filter(
        (F.col("code") != "") & (F.col("name") != "")
    ).distinct()


def build_alias_groups(pairs_df: DataFrame) -> DataFrame:
    """Return each code and name with the smallest code and the size of its connected component."""
    pairs_df = stage(pairs_df)
    # Represent each name by its smallest code, so only names shared by several codes produce edges to traverse.
    edges_df = lookup_join(
        pairs_df, pairs_df.groupBy("name").agg(F.min("code").alias("node")), "name"
    )
    components_df = lookup_join(
        edges_df, connected_components(edges_df.select("code", "node")), "node"
    )
    aliases_df = stage(
        components_df.withColumn("component", F.coalesce("component", "node"))
        .unpivot("component", ["code", "name"], "alias_kind", "alias")
        .distinct()
    )
    min_code = F.min(F.when(F.col("alias_kind") == "code", F.col("alias")))
    groups_df = aliases_df.groupBy("component").agg(
        min_code.alias("group_code"), F.count("*").alias("group_size")
    )
    return lookup_join(aliases_df, groups_df, "component").drop("component")
