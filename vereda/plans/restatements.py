"""Upsert incoming records into the statistics table.

Each feed is deduplicated to its largest record per country and year. That record is matched to an existing statistic
with the same country, year and source, and is inserted only if there is no match:

1. Among the statistics already mapped to its feed, it matches the one with the highest id.
2. Otherwise it matches a statistic with no recorded feed. Feeds in name order are paired with these in descending
   id order, so no two feeds match the same statistic.

The feed of every matched or inserted statistic is recorded, which makes the merge idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.clean.statistics import SOURCES
from vereda.load.statistics import select_feed_records
from vereda.operators.frames import highest
from vereda.operators.numbering import assign_ids
from vereda.storage.scratch import stage

OUTCOME_SCHEMA = "id bigint, feed string, action string"

_STATISTIC_KEY = ["country_id", "year", "source"]
_VALUE_COLUMNS = ["total_migrants", "world_percentage"]


class StatisticChanges(NamedTuple):
    """The statistics to insert and update, each incoming record's outcome, and the full feed mapping after the merge."""

    added: DataFrame
    restated: DataFrame
    outcomes: DataFrame
    feeds: DataFrame


def _with_matched_statistic_id(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Add the id of each record's matching statistic, if any, as ``taken``. ``existing_df`` includes the recorded feeds."""
    max_id_by_feed_df = existing_df.groupBy(*_STATISTIC_KEY, "feed").agg(
        F.max("id").alias("own")
    )
    matched_df = incoming_df.join(max_id_by_feed_df, [*_STATISTIC_KEY, "feed"], "left")
    unmatched_rank = F.count_if(F.col("own").isNull()).over(
        Window.partitionBy(*_STATISTIC_KEY).orderBy("feed")
    )
    id_rank = F.row_number().over(
        Window.partitionBy(*_STATISTIC_KEY).orderBy(F.desc("id"))
    )
    unassigned_df = existing_df.filter(F.col("feed").isNull()).select(
        *_STATISTIC_KEY, F.col("id").alias("spare"), id_rank.alias("turn")
    )
    # Spark applies this window group limit in each task before the shuffle, so keys with many statistics cause no skew.
    unassigned_df = unassigned_df.filter(F.col("turn") <= len(SOURCES))
    paired_df = matched_df.withColumn("turn", unmatched_rank).join(
        unassigned_df, [*_STATISTIC_KEY, "turn"], "left"
    )
    return paired_df.withColumn("taken", F.coalesce("own", "spare"))


def compute_statistic_changes(
    incoming_df: DataFrame, statistics_df: DataFrame, feeds_df: DataFrame
) -> StatisticChanges:
    """Compute the changes to the statistics and feed mapping from incoming records with a ``feed`` and ``country_id``."""
    max_values = F.max(F.struct(*_VALUE_COLUMNS)).alias("stated")
    deduplicated_df = (
        incoming_df.dropna(subset="country_id")
        .groupBy(*_STATISTIC_KEY, "feed")
        .agg(max_values)
    )
    existing_df = statistics_df.join(feeds_df.toDF("id", "feed"), "id", "left")
    stored_values_df = statistics_df.select(
        F.col("id").alias("taken"), F.struct(*_VALUE_COLUMNS).alias("stored")
    )
    is_new = F.col("taken").isNull()
    order_by = ["feed", "country_id", "year"]
    resolved_df = assign_ids(
        _with_matched_statistic_id(deduplicated_df, existing_df),
        order_by,
        "id",
        highest(statistics_df, "id"),
        only=is_new,
    )
    resolved_df = resolved_df.withColumn("id", F.coalesce("id", "taken")).select(
        "*", "stated.*"
    )

    inserted_df = resolved_df.filter(is_new).withColumn("action", F.lit("inserted"))
    action = F.when(F.col("stated") == F.col("stored"), "confirmed").otherwise(
        "restated"
    )
    matched_df = stage(
        resolved_df.join(stored_values_df, "taken")
        .withColumn("action", action)
        .drop("stored")
    )
    # Deriving the mapping from the statistics drops entries for deleted ones, whose ids a new statistic may reuse.
    existing_feeds_df = (
        existing_df.filter(F.col("feed").isNotNull())
        .select("id", "feed")
        .toDF(*feeds_df.columns)
    )
    return StatisticChanges(
        added=inserted_df.select(*statistics_df.columns),
        restated=matched_df.filter(F.col("action") == "restated").select(
            *statistics_df.columns
        ),
        outcomes=inserted_df.unionByName(matched_df).select("id", "feed", "action"),
        feeds=existing_feeds_df.union(
            select_feed_records(resolved_df.filter(F.col("own").isNull()))
        ),
    )
