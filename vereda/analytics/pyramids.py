"""Age and sex pyramids of asylum seekers."""

from functools import reduce
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.extract.responses import DEMOGRAPHIC_COUNT_COLUMNS
from vereda.functions.numbers import percent
from vereda.vocabulary import UNKNOWN

# Count columns are named <sex prefix>_<age band suffix>.
SEX_PREFIXES = {"Female": "f", "Male": "m"}
AGE_BANDS = {
    "0-4": "0_4",
    "5-11": "5_11",
    "12-17": "12_17",
    "18-59": "18_59",
    "60+": "60",
}


def _age_sex_counts() -> dict[tuple[str, str], Column]:
    """Return a count expression per sex and age band. Remainders of totals count as unknown age, or age and sex."""
    counts = {}
    for sex, prefix in SEX_PREFIXES.items():
        band_counts = {
            (sex, band): F.col(f"{prefix}_{suffix}")
            for band, suffix in AGE_BANDS.items()
        }
        counts |= {
            **band_counts,
            (sex, UNKNOWN): reduce(sub, band_counts.values(), F.col(f"{prefix}_total")),
        }
    return counts | {
        (UNKNOWN, UNKNOWN): F.col("total") - F.col("f_total") - F.col("m_total")
    }


def build_age_profile(demographics_df: DataFrame) -> DataFrame:
    """Return the 13 sex and age buckets per year and origin, plus a yearly rollup with a null ``iso_origin``.

    ``people`` sums to each pyramid's total, so an unknown bucket is negative when the breakdown exceeds its total.
    """
    grouped = demographics_df.groupingSets(
        [["year", "iso_origin"], ["year"]], "year", "iso_origin"
    )
    totals_df = grouped.agg(
        *(F.sum(column).alias(column) for column in DEMOGRAPHIC_COUNT_COLUMNS)
    )
    stack_args = [
        value
        for (sex, band), count in _age_sex_counts().items()
        for value in (F.lit(sex), F.lit(band), count)
    ]
    stacked = F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
        "sex", "age_band", "people"
    )
    pyramids_df = totals_df.select("year", "iso_origin", "total", stacked)
    return pyramids_df.withColumn("share", percent("people", "total")).drop("total")
