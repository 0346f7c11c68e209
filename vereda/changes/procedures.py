"""Batch CRUD operations for any warehouse table.

A batch contains a ``call_id`` that orders its calls, the table columns to set, and optionally
``called_at`` and ``db_user``. Nothing is modified in place: each procedure returns the updated
warehouse, including its audit log, and ``Warehouse.save`` persists it.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.changes import judging
from vereda.changes.applying import TableChanges, with_defaults
from vereda.operators.bloom import apply_bloom_filter
from vereda.operators.frames import as_schema, highest
from vereda.storage.scratch import stage, stage_counted
from vereda.warehouse.audit import assign_audit_ids
from vereda.warehouse.constraints import Constraints
from vereda.warehouse.model import Warehouse
from vereda.warehouse.schema import TABLES, get_referencing_columns


class BatchResult(NamedTuple):
    """The updated warehouse and the ``outcome`` of each call in the batch."""

    warehouse: Warehouse
    verdicts: DataFrame


def _prepare_batch(
    batch: DataFrame, name: str, required: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    """Cast a batch to the table schema, add a default timestamp and user, and deduplicate. Raise if it is malformed."""
    audit_defaults = {
        "called_at": F.lit(datetime.now(UTC)),
        "db_user": F.current_user(),
    }
    if missing := [
        column for column in ("call_id", *required) if column not in batch.columns
    ]:
        raise ValueError(f"the batch lacks {', '.join(missing)}")
    if unknown := [
        column
        for column in batch.columns
        if column not in ("call_id", *audit_defaults, *required, *optional)
    ]:
        raise ValueError(f"this change to {name} takes no {', '.join(unknown)}")
    schema = as_schema(
        f"{TABLES[name].schema}, call_id bigint, called_at timestamp, db_user string"
    )
    casts = {
        column: F.col(column).cast(schema[column].dataType) for column in batch.columns
    }
    calls, row_count = stage_counted(
        batch.withColumns(audit_defaults | casts).distinct()
    )
    if calls.agg(F.count_distinct("call_id")).first()[0] != row_count:
        raise ValueError("every call needs a call_id of its own")
    return calls


def _apply_batch(warehouse: Warehouse, validated_changes: TableChanges) -> BatchResult:
    changes = validated_changes.settled()
    audit_df = assign_audit_ids(
        [changes.audit_entries()], after=highest(warehouse["audit"], "audit_id")
    )
    updated_tables = {
        changes.name: changes.result(),
        "audit": warehouse["audit"].unionByName(audit_df),
    }
    return BatchResult(warehouse.replacing(**updated_tables), changes.verdicts())


def read_rows(warehouse: Warehouse, name: str, keys_df: DataFrame) -> DataFrame:
    """Return the table rows that match ``keys_df`` on all of its columns, such as an id or a year."""
    table_df, keys_df = warehouse[name], stage(keys_df.distinct())
    typed_keys_df = keys_df.select(
        *(
            F.col(column).try_cast(table_df.schema[column].dataType)
            for column in keys_df.columns
        )
    )
    return (
        apply_bloom_filter(table_df, typed_keys_df)
        .join(keys_df, keys_df.columns, "semi")
        .select(*TABLES[name].columns)
    )


def insert_rows(warehouse: Warehouse, name: str, batch: DataFrame) -> BatchResult:
    """Insert the rows that satisfy all constraints and conflict with no earlier row, assigning new ids."""
    calls = _prepare_batch(batch, name, required=[], optional=TABLES[name].columns[1:])
    outcomes_df = judging.validate_inserts(
        Constraints.of(warehouse, name), with_defaults(calls, name)
    )
    return _apply_batch(
        warehouse, TableChanges(name, warehouse[name], inserts=outcomes_df)
    )


def update_rows(warehouse: Warehouse, name: str, batch: DataFrame) -> BatchResult:
    """Update rows by primary key. A batch may set at most one unique key, which must be a single column."""
    constraints = Constraints.of(warehouse, name)
    affected_key_exprs = [
        expr
        for key in constraints.unique_keys()
        if key.keys() & set(batch.columns)
        for expr in key.values()
    ]
    if len(affected_key_exprs) > 1:
        raise ValueError(
            f"the batch sets more of the unique keys of {name} than one key of one column"
        )
    key, *columns = TABLES[name].columns
    outcomes_df = judging.validate_updates(
        constraints, _prepare_batch(batch, name, required=[key], optional=columns)
    )
    if affected_key_exprs:
        uniqueness_columns = {
            "scope": F.lit(name),
            "member": F.col(key),
            "name": affected_key_exprs[0],
        }
        outcomes_df = stage(outcomes_df)
        renames_df = judging.filter_by_outcome(outcomes_df, "updated").withColumns(
            uniqueness_columns
        )
        outcomes_df = judging.reject_duplicate_names(
            outcomes_df, constraints.rows.withColumns(uniqueness_columns), renames_df
        )
    return _apply_batch(
        warehouse, TableChanges(name, warehouse[name], updates=outcomes_df)
    )


def delete_rows(warehouse: Warehouse, name: str, batch: DataFrame) -> BatchResult:
    """Delete rows by primary key, except those still referenced by a foreign key."""
    key = TABLES[name].key
    batch = _prepare_batch(batch, name, required=[key], optional=[])

    def prefilter_by_keys(table: str, column: str) -> DataFrame:
        return apply_bloom_filter(warehouse[table], batch.select(key).toDF(column))

    references = [
        judging.references_from_rows(prefilter_by_keys(child, column), column)
        for child, column in get_referencing_columns(name)
    ]
    deletions = judging.resolve_deletes(
        prefilter_by_keys(name, key), key, batch, references
    )
    return _apply_batch(
        warehouse,
        TableChanges(
            name, warehouse[name], deletes=judging.validate_deletes(batch, deletions)
        ),
    )


PROCEDURES = {"insert": insert_rows, "update": update_rows, "delete": delete_rows}
