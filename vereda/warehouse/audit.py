"""The audit log: one row for every row inserted, updated or deleted."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.codes import decode
from vereda.operators.frames import union_all
from vereda.operators.numbering import assign_ids
from vereda.warehouse.schema import TABLES

# Call outcomes that modify a row, mapped to their audit action types.
OUTCOME_TO_ACTION = {"inserted": "Insert", "updated": "Update", "deleted": "Delete"}


def accepted() -> Column:
    """Return a predicate matching validated calls that modified a row."""
    return F.col("outcome").isin(*OUTCOME_TO_ACTION)


def build_call_audit_entries(
    outcomes_df: DataFrame, table: str | Column, key: str
) -> DataFrame:
    """Build audit entries, without audit ids, for accepted calls using each call's timestamp and user."""
    return outcomes_df.filter(accepted()).select(
        "call_id",
        F.lit(table).alias("affected_table"),
        F.col(key).alias("affected_id"),
        decode("outcome", OUTCOME_TO_ACTION).alias("action_type"),
        F.col("called_at").alias("action_timestamp"),
        "db_user",
    )


def assign_audit_ids(entries: Iterable[DataFrame], after: int = 0) -> DataFrame:
    """Union the audit entries and assign sequential audit ids in ``call_id`` order."""
    return assign_ids(union_all(entries), ["call_id"], "audit_id", after).select(
        *TABLES["audit"].columns
    )


class BulkChange(NamedTuple):
    """A bulk action that a job applied to a table. The first column of ``ids`` holds the affected primary keys."""

    table: str
    action: str
    ids: DataFrame


def inserts(tables: dict[str, DataFrame]) -> list[BulkChange]:
    return [BulkChange(name, "Insert", df) for name, df in tables.items()]


def build_bulk_audit_log(
    changes: Sequence[BulkChange], after: int = 0, timestamp: datetime | None = None
) -> DataFrame:
    """Build audit rows for a job's bulk changes, using a single timestamp and the session user.

    Each change is allocated an audit id range the same size as its row id range, which avoids a sort.
    The audit ids have gaps only where the row ids do.
    """
    entries_df = union_all(
        change.ids.select(
            F.lit(step).alias("step"),
            F.lit(change.table).alias("affected_table"),
            F.col(change.ids.columns[0]).alias("affected_id"),
            F.lit(change.action).alias("action_type"),
        )
        for step, change in enumerate(changes)
    )
    offsets = {}
    for step, min_id, max_id in sorted(
        entries_df.groupBy("step")
        .agg(F.min("affected_id"), F.max("affected_id"))
        .collect()
    ):
        offsets[step] = after + 1 - min_id
        after += max_id - min_id + 1
    audit_df = entries_df.withColumns(
        {
            "audit_id": F.col("affected_id") + decode("step", offsets, 0),
            "call_id": F.lit(None).cast("bigint"),
            "action_timestamp": F.lit(timestamp or datetime.now(UTC)),
            "db_user": F.current_user(),
        }
    )
    return audit_df.select(*TABLES["audit"].columns)
