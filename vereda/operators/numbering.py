"""Gapless row numbering for tables and groups too large for a single task.

A ``row_number`` window sorts each group in a single task. Here a range-partitioned sort distributes the
rows across tasks, each task numbers its own partition, and partition offsets turn those numbers into global
ones. The sorted partitions are staged first, so losing an executor cannot change the numbering afterwards.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.columns import ColumnOrName
from vereda.operators.joins import lookup_join
from vereda.storage.scratch import stage

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Number the rows from ``start`` in the given order. Return the numbered DataFrame and its row count."""
    sorted_df = stage(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    # Collects only one row per partition, regardless of table size.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )[partition_id]
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _ROW_OFFSET_BITS)
    ), sum(partition_sizes.values())


def assign_ids(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    id_col: str,
    after: int = 0,
    only: Column | None = None,
) -> DataFrame:
    """Assign ids ``after + 1``, ``after + 2``, ... in order. Rows not matching ``only`` are kept with a null id."""
    if only is None:
        return number_rows(df, order_by, id_col, after + 1)[0]
    numbered_df, _ = number_rows(df, [only.desc(), *order_by], id_col, after + 1)
    return numbered_df.withColumn(id_col, F.when(only, F.col(id_col)))


def number_rows_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    **aggregates: Column
) -> DataFrame:
    """Number the rows from 1 within each non-null key, and add any named per-group aggregates."""
    numbered_df, _ = number_rows(df, [*keys, *order_by], output_col)
    agg_exprs = [aggregate.alias(column) for column, aggregate in aggregates.items()]
    groups_df = numbered_df.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), *agg_exprs
    )
    return (
        lookup_join(numbered_df, groups_df, *keys)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: str,
    value_col: str,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest preceding row with the same key that matches ``condition``, or null if none.

    The rows are numbered twice, once with the matching rows first. The difference between a row's two
    numbers gives the count of matching rows before it, so no task needs all rows of a key.
    """
    numbered_df, _ = number_rows(
        df.withColumn("_chosen", condition.eqNullSafe(True)),
        [key, order_by],
        "_place",
        start=0,
    )
    split_df, _ = number_rows(
        numbered_df, [F.desc("_chosen"), "_place"], "_split", start=0
    )
    matching_df = split_df.filter("_chosen")
    position = F.col("_place")
    split_position = F.col("_split")
    preceding_matches = F.when(F.col("_chosen"), split_position).otherwise(
        position - (split_position - matching_df.count())
    )
    lookup_df = matching_df.select(
        key, (split_position + 1).alias("_before"), F.col(value_col).alias(output_col)
    )
    return lookup_join(
        split_df.withColumn("_before", preceding_matches), lookup_df, key, "_before"
    ).select(*df.columns, output_col)
