"""Clean the household survey.

Answers have no respondent id, so identical answers are indistinguishable from duplicate entries. They
are deduplicated into distinct profiles; ``analytics.estimates`` uses the weights to count people instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.survey import survey_labels, departure_year
from vereda.vocabulary import FIRST_YEAR, LAST_YEAR

PROFILE_COLUMNS = [
    "sex",
    "origin_country",
    "destination_country",
    "motive",
    "category",
    "year",
    "socioeconomic_level",
    "status",
]
_PROFILE_CODES = ["p4_6", "p4_7c", "p4_8", "p4_9", "tam_loc", "cond_resid"]


def _in_year_range() -> Column:
    return F.col("p4_8").between(FIRST_YEAR % 100, LAST_YEAR % 100)


def flaw() -> Column:
    """Return the reason an answer is rejected before deduplication, or null if it is valid."""
    return F.when(departure_year().isNull(), "incomplete").when(
        ~_in_year_range(), "out_of_range"
    )


def decode_answers(answers: DataFrame) -> DataFrame:
    """Filter answers to the study period and add the decoded profile columns."""
    return answers.filter(_in_year_range()).withColumns(
        {**survey_labels(), "year": departure_year()}
    )


def profiles(answers: DataFrame) -> DataFrame:
    """Return one row per distinct profile, with its first answer id and answer count."""
    # Pre-aggregate by the integer codes so there are fewer rows to decode.
    counts_by_code = answers.groupBy(*_PROFILE_CODES).agg(
        F.min("answer_id").alias("answer_id"), F.count("*").alias("count")
    )
    return (
        decode_answers(counts_by_code)
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            F.min("answer_id").alias("first_answer_id"), F.sum("count").alias("answers")
        )
    )


def build_individual_profiles(answers: DataFrame) -> DataFrame:
    """Return the same columns as ``profiles``, with one row per answer and no deduplication."""
    answer_columns = [
        F.col("answer_id").alias("first_answer_id"),
        F.lit(1).cast("bigint").alias("answers"),
    ]
    return decode_answers(answers).select(*PROFILE_COLUMNS, *answer_columns)
