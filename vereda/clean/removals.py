"""Identify the rows removed during cleaning and the reason for each removal."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.clean import incidents, stock, survey
from vereda.operators.frames import (
    count_rows_by_frame,
    union_all,
    union_tagged,
    filter_without_pushdown,
)
from vereda.operators.joins import flag_key_exists, lookup_join
from vereda.storage.scratch import stage

REMOVAL_REASONS = ("incomplete", "out_of_range", "repeated")


def _removal_reason(rejection_reason: Column) -> Column:
    return F.coalesce(rejection_reason, F.lit("repeated")).alias("reason")


def _single_copy_count() -> Column:
    return F.lit(1).cast("bigint").alias("copies")


def removed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw stock rows removed during cleaning."""
    typed_df = stock.cast_numeric_columns(lines.withColumn("raw", F.struct("*")))
    return filter_without_pushdown(typed_df, stock.flaw().isNotNull()).select(
        "raw.*", _removal_reason(stock.flaw()), _single_copy_count()
    )


def removed_answers(answers: DataFrame) -> DataFrame:
    """Return all survey answers except the first answer of each retained profile."""
    # Safe to broadcast: the codebooks allow fewer than 100,000 distinct profiles.
    first_answer_ids = F.broadcast(
        survey.profiles(answers).select(F.col("first_answer_id").alias("answer_id"))
    )
    return answers.join(first_answer_ids, "answer_id", "anti").select(
        "*", _removal_reason(survey.flaw()), _single_copy_count()
    )


def removed_reports(reports: DataFrame) -> DataFrame:
    """Return incident reports with at least one copy removed. Find their ids first, then join back to the full rows."""
    report_counts = reports.groupBy(
        "report_id", _removal_reason(incidents.rejection_reason())
    ).count()
    flagged_df = flag_key_exists(
        report_counts,
        incidents.deduplicate_incidents(reports).select("report_id"),
        "stays",
    )
    removal_counts = flagged_df.select(
        "report_id",
        "reason",
        (F.col("count") - F.col("stays").cast("int")).alias("copies"),
    )
    removed_df = stage(removal_counts.filter(F.col("copies") > 0))
    return (
        lookup_join(reports, removed_df, "report_id").dropna(subset="copies").distinct()
    )


# Maps each feed to its source table and a function returning its removed rows, with ``reason`` and ``copies`` removed.
FEEDS = {
    "stock": ("migrant_stock", removed_lines),
    "survey": ("survey_answers", removed_answers),
    "incidents": ("incident_reports", removed_reports),
}


def reconcile_row_counts(
    inputs: Mapping[str, DataFrame], removed: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the input rows, the rows removed for each reason and the retained rows of each feed."""
    removals_df = union_tagged(
        {feed: df.select("reason", "copies") for feed, df in removed.items()}, "feed"
    )

    def sum_copies(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    return (
        union_all([count_rows_by_frame(inputs, "feed"), removals_df])
        .groupBy("feed")
        .agg(
            F.sum("row_count").alias("input_rows"),
            *(
                sum_copies(F.col("reason") == reason).alias(reason)
                for reason in REMOVAL_REASONS
            ),
            (F.sum("row_count") - sum_copies(F.lit(True))).alias("kept"),
        )
    )
