"""A copy of the warehouse registered in the catalog for other sessions, with a layout optimized for reports.

Migrants and migrations are both bucketed by migrant, so joining them and grouping migrations by migrant needs
no shuffle. Links are bucketed by migration, so joining to them shuffles only the migrations a report selects.
Migrations are partitioned by period and statistics by year, so reports on specific years get partition pruning.
"""

from collections.abc import Iterable, Sequence
from itertools import takewhile

from vereda.changes.applying import TableChanges
from vereda.changes.judging import filter_by_outcome
from vereda.concurrency import map_concurrently
from vereda.storage import files
from vereda.storage.catalog import Layout, SharedTables, compute_bucket_count
from vereda.storage.editions import iter_published_snapshots
from vereda.warehouse.audit import assign_audit_ids
from vereda.warehouse.model import (
    WAREHOUSE_DIR,
    LINK_TABLES,
    Warehouse,
    is_table_modified,
    extract_logical_table,
)
from vereda.warehouse.schema import TABLES

DEFAULT_SHARED_NAME = "migration_warehouse"

LAYOUTS = {
    "migrants": Layout(bucket_key="migrant_id"),
    "migrations": Layout(bucket_key="migrant_id", partition_key="period_id"),
    "migration_risk": Layout(bucket_key="migration_id"),
    "migration_impact": Layout(bucket_key="migration_id"),
    "global_statistics": Layout(partition_key="year"),
}


def _compute_bucket_count(warehouse: Warehouse) -> int:
    return compute_bucket_count(
        max(warehouse[name].count() for name in ("migrants", "migrations"))
    )


def share(
    warehouse: Warehouse, shared: SharedTables, names: Iterable[str] = tuple(TABLES)
) -> Warehouse:
    """Publish the named tables to the catalog, replacing earlier versions, and return the shared warehouse."""
    shared.publish(
        {name: warehouse[name] for name in names},
        LAYOUTS,
        _compute_bucket_count(warehouse),
    )
    return Warehouse.of_shared(shared)


def sync_shared_copy(out_dir: str, shared: SharedTables) -> list[str]:
    """Sync a shared copy with the warehouse under ``out_dir`` and return the names of the tables written.

    The copy tracks its source snapshot, so a table is rewritten only if a newer snapshot modified it or its catalog
    entry now points elsewhere. All tables are written on the first sync, after any other publish to the copy, and
    when the fact tables need a different bucket count, since shuffle-free joins require matching bucket counts.
    Rows appended only to the copy are lost the next time their table is rewritten.
    """
    spark = shared.spark
    snapshots = list(
        iter_published_snapshots(
            spark, files.qualify_path(spark, f"{out_dir}/{WAREHOUSE_DIR}")
        )
    )
    if not snapshots:
        raise FileNotFoundError(f"no warehouse is published under {out_dir}")
    warehouse = Warehouse.published(spark, out_dir)
    last_synced_dir = shared.source()
    newer_snapshots = list(
        takewhile(lambda snapshot: snapshot.folder != last_synced_dir, snapshots)
    )
    num_buckets = _compute_bucket_count(warehouse)
    needs_full_sync = (
        len(newer_snapshots) == len(snapshots) or num_buckets != shared.buckets()
    )

    def is_stale(name: str) -> bool:
        return (
            needs_full_sync
            or not shared.is_intact(name)
            or any(is_table_modified(snapshot, name) for snapshot in newer_snapshots)
        )

    stale_tables = [
        name
        for name, stale in map_concurrently(spark, TABLES, is_stale).items()
        if stale
    ]
    if stale_tables or newer_snapshots:
        shared.publish(
            {name: warehouse[name] for name in stale_tables},
            LAYOUTS,
            num_buckets,
            source=snapshots[0].folder,
        )
    return stale_tables


def write_changes(shared: SharedTables, table_changes: Sequence[TableChanges]) -> None:
    """Apply resolved migrant, migration and link changes to a shared copy of the stored warehouse.

    Links and audit rows are insert-only, so they are appended. The other tables are rewritten in full.
    """
    changes_by_table = {changes.name: changes for changes in table_changes}
    new_links_df = filter_by_outcome(
        changes_by_table.pop("migration_links").inserts, "inserted"
    )
    appends = {
        name: extract_logical_table(new_links_df, name) for name in LINK_TABLES.values()
    }
    appends["audit"] = assign_audit_ids(
        changes.audit_entries() for changes in table_changes
    )
    updated_tables = {
        name: changes.result() for name, changes in changes_by_table.items()
    }
    shared.publish(updated_tables, LAYOUTS)
    map_concurrently(
        shared.spark,
        appends,
        lambda name: shared.append(name, appends[name], LAYOUTS.get(name, Layout())),
    )
