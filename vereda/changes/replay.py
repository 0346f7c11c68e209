"""Replay calls on migrants, migrations and links with set-based operations instead of one at a time.

Calls can only reference rows that existed before the replay, and links are never deleted.
Dependencies are therefore acyclic and can be resolved in three steps:

1. a migration is deleted unless a stored link or an earlier link insert references it;
2. migration inserts are validated assuming no migrant is deleted, given the unique keys freed by step 1;
3. a migrant is deleted once its stored migrations are deleted, unless a new one was inserted first.

Inserts whose parent was deleted by an earlier call are then rejected. This cannot unblock another
call, because all inserts that conflict on a unique key reference the same parent.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.changes import judging
from vereda.changes.applying import TableChanges
from vereda.changes.calls import batch_of, batches_of
from vereda.concurrency import run_concurrently
from vereda.operators.bloom import apply_bloom_filter
from vereda.operators.frames import union_all, union_tagged
from vereda.sources.tables import Tables
from vereda.storage.scratch import stage
from vereda.warehouse.constraints import Constraints, with_typed_entry_key
from vereda.warehouse.model import LINK_TABLES, Warehouse


def get_constraints(tables: Tables, name: str) -> Constraints:
    return Constraints.of(Warehouse.of_tables(tables), name)


def _get_link_calls(tables: Tables) -> DataFrame:
    batches = {
        kind: batch_of(tables, f"create_migration_{kind}") for kind in LINK_TABLES
    }
    return with_typed_entry_key(union_tagged(batches, "kind"))


def validate_link_changes(tables: Tables) -> TableChanges:
    """Validate the calls that insert risk and impact links."""
    outcomes_df = judging.validate_inserts(
        Constraints.of_stored_links(tables), _get_link_calls(tables)
    )
    return TableChanges(
        "migration_links",
        tables["migration_links"],
        inserts=outcomes_df.drop("typed_entry"),
    )


def _references_from_link_calls(tables: Tables) -> DataFrame:
    """Return migration references from link calls with a valid entry. New and duplicate links both block a delete."""
    calls = _get_link_calls(tables).withColumnRenamed("migration_id", "target")
    valid_calls = (
        Constraints.of_stored_links(tables)
        .with_fault(calls)
        .filter(F.col("fault").isNull())
    )
    return judging.references_from_calls(valid_calls, "target")


def _filter_affected_migrations(
    migrations: DataFrame, creates: DataFrame, *keyed_batches: DataFrame
) -> DataFrame:
    """Keep migrations targeted by a call or whose migrant has a pending insert. Bloom false positives are harmless."""
    migration_ids = union_all(calls.select("migration_id") for calls in keyed_batches)
    return stage(
        apply_bloom_filter(migrations, migration_ids, creates.select("migrant_id"))
    )


def validate_migration_changes(
    tables: Tables, *extra_references: DataFrame
) -> tuple[TableChanges, DataFrame]:
    """Validate migration inserts, updates and deletes. Return the changes and the resolved deletions."""
    creates, updates, deletes = batches_of(
        tables, "create_migration", "update_migration", "delete_migration"
    )
    base_constraints = get_constraints(tables, "migrations")
    constraints = replace(
        base_constraints,
        rows=_filter_affected_migrations(
            base_constraints.rows, creates, updates, deletes
        ),
    )
    links = apply_bloom_filter(
        tables["migration_links"], deletes.select("migration_id")
    )
    references = [
        judging.references_from_rows(links, "migration_id"),
        *extra_references,
    ]
    deletions = judging.resolve_deletes(
        constraints.rows, "migration_id", deletes, references
    )
    changes = TableChanges(
        "migrations",
        base_constraints.rows,
        inserts=judging.validate_inserts(constraints, creates, deletions),
        updates=judging.validate_updates(constraints, updates, deletions),
        deletes=judging.validate_deletes(deletes, deletions),
    )
    return changes, deletions


def _validate_migrant_changes(
    tables: Tables, *references: DataFrame
) -> tuple[TableChanges, DataFrame]:
    constraints = get_constraints(tables, "migrants")
    deletes = batch_of(tables, "delete_migrant")
    deletions = judging.resolve_deletes(
        constraints.rows, "migrant_id", deletes, references
    )
    changes = TableChanges(
        "migrants",
        constraints.rows,
        inserts=judging.validate_inserts(
            constraints, batch_of(tables, "create_migrant")
        ),
        updates=judging.validate_updates(
            constraints, batch_of(tables, "update_migrant"), deletions
        ),
        deletes=judging.validate_deletes(deletes, deletions),
    )
    return changes, deletions


def _reject_orphans(changes: TableChanges, parent_deletions: DataFrame) -> TableChanges:
    return replace(
        changes,
        inserts=judging.reject_orphan_inserts(changes.inserts, parent_deletions),
    )


def replay_calls(tables: Tables) -> list[TableChanges]:
    """Return the changes to migrants, migrations and links, accounting for dependencies between their calls."""
    links, (migrations, migration_deletions) = run_concurrently(
        tables.spark,
        lambda: validate_link_changes(tables),
        lambda: validate_migration_changes(tables, _references_from_link_calls(tables)),
    )
    migrants, migrant_deletions = _validate_migrant_changes(
        tables,
        judging.references_from_rows(
            migrations.rows, "migrant_id", migration_deletions
        ),
        judging.references_from_calls(
            judging.filter_by_outcome(migrations.inserts, "inserted"), "migrant_id"
        ),
    )
    return [
        migrants,
        _reject_orphans(migrations, migrant_deletions),
        _reject_orphans(links, migration_deletions),
    ]


def with_pending_audit(tables: Tables) -> Warehouse:
    """Return the stored warehouse with its audit table replaced by the replayed changes, without audit ids."""
    audit_df = union_all(changes.audit_entries() for changes in replay_calls(tables))
    return Warehouse.of_tables(tables).replacing(audit=audit_df)
