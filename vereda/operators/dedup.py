"""Deduplicate rows by key using an explicit ordering column.

These use aggregates rather than windows: partial aggregation runs before the shuffle, so a key
with a billion duplicates sends one row per task. Null keys form one group. The ordering column
must be unique within a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.operators.joins import flag_key_exists


def _deduplicate(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_exprs = [
        agg_func(column, order_col).alias(column)
        for column in df.columns
        if column not in keys
    ]
    aggregate_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(*value_exprs, *aggregate_exprs)
        .select(*df.columns, *aggregates)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, plus any named aggregates over all rows of the key."""
    return _deduplicate(F.min_by, df, keys, order_col, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any named aggregates over all rows of the key."""
    return _deduplicate(F.max_by, df, keys, order_col, aggregates)


def flag_first(
    df: DataFrame, keys: Sequence[str | Column], id_col: str, flag_col: str
) -> DataFrame:
    """Keep all rows and add a ``flag_col`` that is true for the row with the lowest ``id_col`` per key.

    The flag is joined back on the unique ``id_col``, so that join is not skewed either.
    """
    return flag_key_exists(
        df, df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col), flag_col
    )
