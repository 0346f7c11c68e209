"""Enforce multiple unique constraints in first-come, first-served order.

A candidate row is accepted if no earlier *accepted* row shares one of its keys. Rejected rows block nothing, so
with two keys the outcome can depend on an arbitrarily long chain of rows, which no fixed number of joins resolves.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.operators.components import connected_components
from vereda.operators.dedup import flag_first
from vereda.operators.frames import highest, union_all
from vereda.operators.joins import flag_key_exists, lookup_join
from vereda.operators.numbering import number_rows_by_key
from vereda.storage.scratch import stage, stage_counted

CANDIDATES_PER_TASK = 500_000


def _select_uncontested(
    candidates_df: DataFrame, order_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the candidates that are the earliest on all of their keys. These are always accepted."""
    earliest_dfs = [
        flag_first(candidates_df, [key], order_col, "first").where(
            F.col("first") | F.col(key).isNull()
        )
        for key in keys
    ]
    return (
        union_all(earliest_dfs)
        .groupBy(order_col, *keys)
        .count()
        .where(F.col("count") == len(keys))
        .drop("count")
    )


def _drop_conflicting(
    candidates_df: DataFrame, accepted_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for key in keys:
        candidates_df = (
            flag_key_exists(candidates_df, accepted_df.select(key), "taken")
            .where(~F.col("taken"))
            .drop("taken")
        )
    return candidates_df


def _with_conflict_groups(
    candidates_df: DataFrame, order_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add a conflict group id, ``tangle``, for candidates connected by shared keys. The groups are independent."""
    edge_dfs = [
        lookup_join(
            candidates_df,
            candidates_df.groupBy(key).agg(F.min(order_col).alias("rival")),
            key,
        )
        for key in keys
    ]
    components_df = connected_components(
        union_all(edge_dfs).select(order_col, "rival")
    ).toDF(order_col, "tangle")
    return lookup_join(candidates_df, components_df, order_col).withColumn(
        "tangle", F.coalesce("tangle", order_col)
    )


def _resolve_sequentially(
    candidates_df: DataFrame, order_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the accepted candidates by scanning each hash bucket (``bundle``) in order."""

    def resolve_bucket(bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        used_keys = set()
        sorted_pdf = bucket_pdf.sort_values(order_col)[[order_col, *keys]]

        def try_accept(*values: str | None) -> bool:
            row_keys = {pair for pair in enumerate(values) if pd.notna(pair[1])}
            is_accepted = used_keys.isdisjoint(row_keys)
            if is_accepted:
                used_keys.update(row_keys)
            return is_accepted

        return sorted_pdf.loc[list(map(try_accept, *(sorted_pdf[key] for key in keys)))]

    return candidates_df.groupBy("bundle").applyInPandas(
        resolve_bucket, candidates_df.select(order_col, *keys).schema
    )


def resolve_key_conflicts(
    candidates_df: DataFrame,
    order_col: str,
    keys: Sequence[str],
    per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return the ``order_col`` values of the accepted candidates. ``order_col`` must be unique; null keys never conflict.

    A single key, of any type, needs one aggregation. Multiple keys must be strings. Joins resolve the
    uncontested candidates and those they block, which covers nearly all rows. The rest are split into
    independent conflict groups and resolved in parallel. A group of more than ``per_task`` candidates is
    numbered once and then processed in sequential batches of that size, each reading only its own partition.
    """
    candidates_df = candidates_df.select(order_col, *keys)
    if len(keys) == 1:
        null_key_salt = F.when(F.col(keys[0]).isNull(), F.col(order_col)).alias("alone")
        return (
            candidates_df.groupBy(*keys, null_key_salt)
            .agg(F.min(order_col).alias(order_col))
            .select(order_col)
        )
    uncontested_df = stage(_select_uncontested(candidates_df, order_col, keys))
    keyed_df = candidates_df.where(~reduce(and_, (F.col(key).isNull() for key in keys)))
    contested_df, contested_count = stage_counted(
        _drop_conflicting(keyed_df, uncontested_df, keys)
    )
    if not contested_count:
        return uncontested_df.select(order_col)

    ranked_df = number_rows_by_key(
        stage(_with_conflict_groups(contested_df, order_col, keys)),
        ["tangle"],
        [order_col],
        "turn",
    )
    num_buckets = max(
        contested_count // per_task + 1,
        candidates_df.sparkSession.sparkContext.defaultParallelism,
    )
    partition_exprs = {
        "wave": F.floor((F.col("turn") - 1) / per_task),
        "bundle": F.pmod(F.xxhash64("tangle"), F.lit(num_buckets)),
    }
    ranked_df = stage(ranked_df.withColumns(partition_exprs), partition_by="wave")
    accepted_dfs = []
    for batch_index in range(highest(ranked_df, "wave") + 1):
        batch_df = ranked_df.where(F.col("wave") == batch_index)
        batch_df = (
            _drop_conflicting(batch_df, union_all(accepted_dfs), keys)
            if accepted_dfs
            else batch_df
        )
        accepted_dfs.append(stage(_resolve_sequentially(batch_df, order_col, keys)))
    return union_all([uncontested_df, *accepted_dfs]).select(order_col)
