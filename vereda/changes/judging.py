"""Validate a whole batch of calls at once, as if they had run sequentially in ``call_id`` order.

A batch has a unique ``call_id`` and the table columns that its calls set. Validation adds an
``outcome``. The only time-dependent state the steps share is when each row is deleted. It is passed
as ``deletions_df``: the row's key and ``deleted_by``, the ID of the call that deleted it, if any.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.operators.first_come import resolve_key_conflicts
from vereda.operators.frames import create_literal_df, union_all
from vereda.operators.joins import flag_key_exists, lookup_join
from vereda.operators.renames import resolve_renames
from vereda.storage.scratch import stage
from vereda.warehouse.constraints import Constraints

MIN_CALL_ID = -(2**63)
MAX_CALL_ID = 2**63 - 1


def filter_by_outcome(validated_df: DataFrame, outcome: str) -> DataFrame:
    return validated_df.filter(F.col("outcome") == outcome)


def with_deleted_by(df: DataFrame, deletions_df: DataFrame | None) -> DataFrame:
    """Add ``deleted_by``, the ID of the call that deletes each row, or null if the row is not deleted."""
    if deletions_df is None:
        return df.withColumn("deleted_by", F.lit(None).cast("bigint"))
    key_col = deletions_df.columns[0]
    return df.join(deletions_df.select(key_col, "deleted_by"), key_col, "left")


def _is_missing_or_deleted() -> Column:
    return F.col("stored").isNull() | F.coalesce(
        F.col("call_id") > F.col("deleted_by"), F.lit(False)
    )


def references_from_rows(
    children_df: DataFrame, fk_col: str, deletions_df: DataFrame | None = None
) -> DataFrame:
    """Return foreign key references from existing child rows, each active until the child is deleted."""
    free_before = F.when(F.col("deleted_by").isNull(), F.lit(MIN_CALL_ID))
    references_df = with_deleted_by(children_df, deletions_df).select(
        fk_col, "deleted_by", free_before
    )
    return references_df.toDF("held", "free_after", "free_before")


def references_from_calls(calls_df: DataFrame, fk_col: str) -> DataFrame:
    """Return foreign key references created by calls, each active from its call onward."""
    return calls_df.select(fk_col, "call_id").toDF("held", "free_before")


def resolve_deletes(
    target_df: DataFrame,
    key_col: str,
    batch_df: DataFrame,
    reference_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Return ``deleted_by`` and the reference count (``holds``) for each existing row targeted by a delete call.

    A row is unreferenced during at most one interval of call IDs. The first call in that interval deletes it.
    """
    empty_df = create_literal_df(
        target_df.sparkSession, [], "held bigint, free_after bigint, free_before bigint"
    )
    intervals_df = (
        union_all(reference_dfs or [empty_df])
        .groupBy(F.col("held").alias(key_col))
        .agg(
            F.max("free_after").alias("after"),
            F.min("free_before").alias("before"),
            F.count("*").alias("holds"),
        )
    )
    call_id = F.col("call_id")
    is_blocked = F.coalesce(
        (call_id <= F.col("after")) | (call_id >= F.col("before")), F.lit(False)
    )
    calls_by_key = lookup_join(batch_df, intervals_df, key_col).groupBy(key_col)
    deletions_df = calls_by_key.agg(
        F.min(F.when(~is_blocked, call_id)).alias("deleted_by"),
        F.max("holds").alias("holds"),
    )
    return stage(deletions_df.join(target_df, key_col, "semi"))


def validate_deletes(batch_df: DataFrame, deletions_df: DataFrame) -> DataFrame:
    """Mark each delete as ``not_found``, ``referenced`` or ``deleted`` and add the reference count (``holds``)."""
    outcome = F.when(_is_missing_or_deleted(), "not_found").when(
        F.col("call_id") == F.col("deleted_by"), "deleted"
    )
    joined_df = lookup_join(
        batch_df,
        deletions_df.withColumn("stored", F.lit(True)),
        deletions_df.columns[0],
    )
    return joined_df.select(
        *batch_df.columns, outcome.otherwise("referenced").alias("outcome"), "holds"
    )


def _flag_existing_duplicates(
    checked_df: DataFrame,
    batch_df: DataFrame,
    existing_df: DataFrame,
    unique_key: dict[str, Column],
) -> DataFrame:
    """Set ``fault`` to ``duplicate`` for otherwise valid calls whose unique key is still used by an existing row."""
    key_cols = {f"part_{name}": expr for name, expr in unique_key.items()}
    taken_until = F.max(F.coalesce("deleted_by", F.lit(MAX_CALL_ID))).alias(
        "taken_until"
    )
    existing_keys_df = (
        existing_df.withColumns(key_cols).groupBy(*key_cols).agg(taken_until)
    )
    # Semi-join first so that only keys present in the batch reach the lookup join's shuffle.
    matched_keys_df = existing_keys_df.join(
        batch_df.withColumns(key_cols).select(*key_cols).distinct(),
        list(key_cols),
        "semi",
    )
    violation = F.coalesce(
        "fault", F.when(F.col("call_id") <= F.col("taken_until"), "duplicate")
    )
    return (
        lookup_join(checked_df.withColumns(key_cols), matched_keys_df, *key_cols)
        .withColumn("fault", violation)
        .select(*checked_df.columns)
    )


def _composite_key(unique_key: dict[str, Column]) -> Column:
    """Combine the columns of a unique key into a single value, which is null if any of them is null."""
    key_cols = list(unique_key.values())
    return (
        key_cols[0]
        if len(key_cols) == 1
        else F.when(reduce(and_, map(F.isnotnull, key_cols)), F.struct(*key_cols))
    )


def validate_inserts(
    constraints: Constraints, batch_df: DataFrame, deletions_df: DataFrame | None = None
) -> DataFrame:
    """Mark each insert as ``bad_<column>``, ``duplicate`` or ``inserted``. Unique keys of deleted rows can be reused."""
    checked_df = constraints.with_fault(batch_df)
    key_cols = {}
    for unique_key in constraints.unique_keys():
        checked_df = _flag_existing_duplicates(
            checked_df,
            batch_df,
            with_deleted_by(constraints.rows, deletions_df),
            unique_key,
        )
        key_cols[f"claim_{len(key_cols)}"] = _composite_key(unique_key)
    if not key_cols:
        return checked_df.select(
            *batch_df.columns, F.coalesce("fault", F.lit("inserted")).alias("outcome")
        )
    checked_df = stage(checked_df)
    accepted_df = resolve_key_conflicts(
        checked_df.filter(F.col("fault").isNull()).withColumns(key_cols),
        "call_id",
        list(key_cols),
    )
    outcome = F.coalesce(
        "fault", F.when(F.col("wins"), "inserted").otherwise("duplicate")
    )
    return flag_key_exists(checked_df, accepted_df, "wins").select(
        *batch_df.columns, outcome.alias("outcome")
    )


def reject_orphan_inserts(
    validated_df: DataFrame, parent_deletions_df: DataFrame
) -> DataFrame:
    """Reject inserts whose parent row was deleted by an earlier call."""
    fk_col = parent_deletions_df.columns[0]
    outcome = F.when(F.col("call_id") > F.col("deleted_by"), f"bad_{fk_col}").otherwise(
        F.col("outcome")
    )
    return (
        lookup_join(validated_df, parent_deletions_df, fk_col)
        .withColumn("outcome", outcome)
        .select(*validated_df.columns)
    )


def validate_updates(
    constraints: Constraints, batch_df: DataFrame, deletions_df: DataFrame | None = None
) -> DataFrame:
    """Mark each update as ``not_found``, ``bad_<column>`` or ``updated``. ``reject_duplicate_names`` checks uniqueness."""
    key_col = constraints.table.key
    existing_df = with_deleted_by(
        constraints.rows.select(key_col), deletions_df
    ).withColumn("stored", F.lit(True))
    outcome = F.when(_is_missing_or_deleted(), "not_found").otherwise(
        F.coalesce("fault", F.lit("updated"))
    )
    return lookup_join(constraints.with_fault(batch_df), existing_df, key_col).select(
        *batch_df.columns, outcome.alias("outcome")
    )


def reject_duplicate_names(
    validated_df: DataFrame, members_df: DataFrame, renames_df: DataFrame
) -> DataFrame:
    """Mark a rename as ``duplicate`` if another member has the new name at the time of the call."""
    rejected_df = renames_df.select("call_id").join(
        resolve_renames(members_df, renames_df, "call_id"), "call_id", "anti"
    )
    outcome = F.when(F.col("refused"), "duplicate").otherwise(F.col("outcome"))
    return (
        flag_key_exists(validated_df, rejected_df, "refused")
        .withColumn("outcome", outcome)
        .drop("refused")
    )
