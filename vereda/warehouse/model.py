"""A single logical view of the warehouse over either of its two storage layouts.

A refresh writes the fourteen tables separately. The stored layout has six: it combines the seven small
dimensions into ``catalog_entries`` and the two bridge tables into ``migration_links``, with ``kind``
as the discriminator column.

Later snapshots are applied on top of either layout. A snapshot either contains full tables, which replace
earlier versions, or is an *increment* containing only inserted and updated rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.operators.dedup import keep_last
from vereda.sources.tables import Tables
from vereda.storage import files
from vereda.storage.catalog import SharedTables
from vereda.storage.editions import (
    Snapshot,
    get_latest_snapshot,
    publish,
    iter_published_snapshots,
)
from vereda.warehouse.schema import TABLES

# The subdirectory of the refresh output that contains the warehouse snapshots.
WAREHOUSE_DIR = "warehouse"
# Snapshot metadata files: one marks a full reload, the other points an increment to its base tables.
LOADED = "LOADED"
_BASE_POINTER_FILE = "BASE"

STORED_TABLES = (
    "countries",
    "catalog_entries",
    "migrants",
    "migrations",
    "migration_links",
    "global_statistics",
)


@dataclass(frozen=True)
class StorageMapping:
    """A logical table's location in the stored layout; ``columns`` maps to the logical columns by position."""

    table: str
    kind: str
    columns: tuple[str, ...]


STORAGE_MAPPINGS = {
    "regions": StorageMapping("catalog_entries", "region", ("entry_id", "name")),
    "socioeconomic_levels": StorageMapping(
        "catalog_entries", "level", ("entry_id", "name")
    ),
    "motive_categories": StorageMapping(
        "catalog_entries", "category", ("entry_id", "name")
    ),
    "motives": StorageMapping(
        "catalog_entries", "motive", ("entry_id", "name", "parent_id")
    ),
    "periods": StorageMapping("catalog_entries", "period", ("entry_id", "year")),
    "risks": StorageMapping("catalog_entries", "risk", ("entry_id", "name", "type")),
    "impacts": StorageMapping(
        "catalog_entries", "impact", ("entry_id", "type", "name")
    ),
    "migration_risk": StorageMapping(
        "migration_links", "risk", ("link_id", "migration_id", "entry_id")
    ),
    "migration_impact": StorageMapping(
        "migration_links", "impact", ("link_id", "migration_id", "entry_id")
    ),
}

# Logical table names by catalog entry kind and by link kind.
CATALOG_TABLES = {
    mapping.kind: name
    for name, mapping in STORAGE_MAPPINGS.items()
    if mapping.table == "catalog_entries"
}
LINK_TABLES = {
    mapping.kind: name
    for name, mapping in STORAGE_MAPPINGS.items()
    if mapping.table == "migration_links"
}

# Maximum name length for each kind of catalog entry. Periods have no name.
MAX_NAME_LENGTHS = {
    kind: field.max_length
    for kind, name in CATALOG_TABLES.items()
    for field in TABLES[name].fields
    if field.max_length
}


def extract_logical_table(stored_df: DataFrame, name: str) -> DataFrame:
    """Filter a combined table to one logical table and rename its columns to match the logical schema."""
    mapping = STORAGE_MAPPINGS[name]
    return (
        stored_df.filter(F.col("kind") == mapping.kind)
        .select(*mapping.columns)
        .toDF(*TABLES[name].columns)
    )


def read_stored_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the tables from a folder's latest snapshot, or from the folder itself if it has no snapshots."""
    snapshot = get_latest_snapshot(spark, folder)
    return Tables(spark, snapshot.folder if snapshot else folder)


def write_increment(
    snapshot: Snapshot,
    base_dir: str,
    inserts: Mapping[str, DataFrame],
    updates: Mapping[str, DataFrame],
) -> None:
    """Write an incremental snapshot. Tables with no full snapshot fall back to the stored tables in ``base_dir``."""
    version = F.lit(int(snapshot.folder.rpartition("/")[2]))
    tables = {f"added_{name}": df for name, df in inserts.items()}
    tables |= {
        f"updated_{name}": df.withColumn("edition", version)
        for name, df in updates.items()
    }
    snapshot.write(tables=tables)
    snapshot.add_note(_BASE_POINTER_FILE, files.qualify_path(snapshot.spark, base_dir))


def is_table_modified(snapshot: Snapshot, name: str) -> bool:
    """Return whether a snapshot replaces a table, or inserts or updates any of its rows."""
    change_tables = filter(snapshot.has_table, (f"added_{name}", f"updated_{name}"))
    return snapshot.has_table(name) or any(
        not snapshot.table(table, TABLES[name].schema).isEmpty()
        for table in change_tables
    )


def _apply_increments(
    df: DataFrame, name: str, increments: Sequence[Snapshot]
) -> DataFrame:
    key = TABLES[name].key
    schema = TABLES[name].schema
    insert_paths, update_paths = (
        [
            f"{snapshot.folder}/{table}.parquet"
            for snapshot in increments
            if snapshot.has_table(table)
        ]
        for table in (f"added_{name}", f"updated_{name}")
    )
    if insert_paths:
        df = df.unionByName(df.sparkSession.read.schema(schema).parquet(*insert_paths))
    if update_paths:
        updates_df = df.sparkSession.read.schema(f"{schema}, edition int").parquet(
            *update_paths
        )
        df = df.join(updates_df, key, "anti").unionByName(
            keep_last(updates_df, [key], "edition").drop("edition")
        )
    return df


class Warehouse:
    """The fourteen logical tables, accessed by name and loaded lazily."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def keys(self, name: str) -> DataFrame:
        """Return the primary keys of a table."""
        return self[name].select(TABLES[name].key)

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a new warehouse with the given tables replaced."""
        return Warehouse(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def adding(self, **tables: DataFrame) -> "Warehouse":
        """Return a new warehouse with rows appended to the given tables."""
        return self.replacing(
            **{name: self[name].unionByName(df) for name, df in tables.items()}
        )

    def save(self, out_dir: str, names: Iterable[str] = tuple(TABLES)) -> None:
        """Publish the named tables under ``out_dir``. Other tables keep their previously published versions."""
        publish(
            self.spark,
            f"{out_dir}/{WAREHOUSE_DIR}",
            tables={name: self[name] for name in names},
        )

    @classmethod
    def of_edition(cls, snapshot: Snapshot) -> "Warehouse":
        """Create a warehouse from the tables in a single snapshot."""
        return cls(
            snapshot.spark, lambda name: snapshot.table(name, TABLES[name].schema)
        )

    @classmethod
    def published(cls, spark: SparkSession, out_dir: str) -> "Warehouse | None":
        """Load the refresh output under ``out_dir`` with later snapshots applied, or return None if there is none."""
        snapshots = list(iter_published_snapshots(spark, f"{out_dir}/{WAREHOUSE_DIR}"))

        def open_table(name: str) -> DataFrame:
            newer_snapshots = list(
                takewhile(lambda snapshot: not snapshot.has_table(name), snapshots)
            )
            if len(newer_snapshots) < len(snapshots):
                return _apply_increments(
                    cls.of_edition(snapshots[len(newer_snapshots)])[name],
                    name,
                    newer_snapshots,
                )
            if (base_dir := snapshots[-1].note(_BASE_POINTER_FILE)) is None:
                raise FileNotFoundError(
                    f"no edition under {out_dir}/{WAREHOUSE_DIR} holds the table {name}"
                )
            return _apply_increments(
                cls.stored(spark, base_dir)[name], name, newer_snapshots
            )

        return cls(spark, open_table) if snapshots else None

    @classmethod
    def stored(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Load a warehouse from a folder in the six-table layout."""
        return cls.of_tables(read_stored_tables(spark, folder))

    @classmethod
    def of_tables(cls, tables: Tables) -> "Warehouse":
        """Create a warehouse from the six-table layout. The audit table is optional."""

        def open_table(name: str) -> DataFrame:
            if name in STORAGE_MAPPINGS:
                return extract_logical_table(tables[STORAGE_MAPPINGS[name].table], name)
            return tables.or_empty(name) if name == "audit" else tables[name]

        return cls(tables.spark, open_table)

    @classmethod
    def of_shared(cls, shared: SharedTables) -> "Warehouse":
        """Create a warehouse from shared catalog tables, so reports benefit from their bucketing and partitioning."""
        return cls(
            shared.spark, lambda name: shared[name].select(*TABLES[name].columns)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open the warehouse in a folder, trying a shared copy, then refresh output, then the stored tables."""
        if shared := SharedTables.at(spark, folder):
            return cls.of_shared(shared)
        return cls.published(spark, folder) or cls.stored(spark, folder)
