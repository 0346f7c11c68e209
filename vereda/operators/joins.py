"""Lookup joins that tolerate skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per key. Null keys never match.

    Spark broadcasts the lookup table when its measured size allows. Otherwise adaptive execution splits
    a skewed key across tasks, but only if both sides come directly from a shuffle introduced for this
    join, which is not the case when ``lookup_df`` was just grouped by the same key. The null-safe
    comparison hashes differently from a plain key, which forces that shuffle on both sides.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    right_df = lookup_df.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(right_df, join_conditions, "left").drop(*aliases.values())


def flag_key_exists(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``keys_df``, a table of distinct keys."""
    joined_df = lookup_join(
        df, keys_df.withColumn(flag_col, F.lit(True)), *keys_df.columns
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())
