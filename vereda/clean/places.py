"""Clean the country list and asylum demographics extracted from API responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.extract.responses import DEMOGRAPHIC_COUNT_COLUMNS
from vereda.functions.codes import replace_values
from vereda.functions.text import normalize_code, title_case, trim_whitespace
from vereda.operators.dedup import keep_first


def countries(
    extract: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Keep the first fetch per ISO code, with the row count in ``fetches``. ``renames`` replaces exact name matches."""
    normalized_df = extract.select(
        normalize_code("iso").alias("iso"),
        replace_values(trim_whitespace("name"), renames or {}).alias("name"),
        trim_whitespace("region").alias("region"),
        "fetch_id",
    )
    return keep_first(normalized_df, ["iso"], "fetch_id", fetches=F.count("*"))


def filter_valid_demographics(extract: DataFrame) -> DataFrame:
    """Return normalized rows that have a year, an origin and a positive total, with a ``source_order`` sort key."""
    return extract.filter(
        F.col("year").isNotNull() & F.col("origin").isNotNull() & (F.col("total") > 0)
    ).select(
        "year",
        normalize_code("iso_origin").alias("iso_origin"),
        title_case(trim_whitespace("origin")).alias("origin"),
        "destination",
        *(
            F.coalesce(column, F.lit(0)).alias(column)
            for column in DEMOGRAPHIC_COUNT_COLUMNS
        ),
        F.struct("fetch_id", "page", "position").alias("source_order"),
    )


def demographics(extract: DataFrame) -> DataFrame:
    """Keep the first valid row per year and origin code, with the row count in ``copies``."""
    deduplicated_df = keep_first(
        filter_valid_demographics(extract),
        ["year", "iso_origin"],
        "source_order",
        copies=F.count("*"),
    )
    return deduplicated_df.drop("source_order")
