"""Job output, published as versioned snapshots.

Each run writes a new directory under its output root and adds a commit marker once every table is complete::

    clean/000001/{_PUBLISHED, stock/, survey/}
    clean/000002/{stock/}                        incomplete: never read
    clean/000003/{_PUBLISHED, stock/, survey/}   current

Readers use the latest published snapshot. A rerun therefore replaces all tables atomically, a crash
replaces none, and no job deletes or overwrites anything. Expiring old snapshots is left to the
storage retention policy.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vereda.concurrency import map_concurrently
from vereda.operators.frames import create_literal_df
from vereda.sources.csv_tables import read_csv, write_csv
from vereda.sources.parquet import read_parquet, write_parquet
from vereda.storage import files
from vereda.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

STARTED_MARKER = "_STARTED"
PUBLISHED_MARKER = "_PUBLISHED"


class Snapshot:
    """One output directory, with CSV tables under ``name/`` and Parquet tables under ``name.parquet/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.written: dict[str, int] = {}

    def write(
        self,
        csv: Mapping[str, DataFrame] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write CSV and Parquet tables concurrently and record their row counts in ``written``."""
        csv, tables = csv or {}, tables or {}

        def write_table(name: str) -> int:
            if name in csv:
                return write_csv(csv[name], f"{self.folder}/{name}")
            return write_parquet(tables[name], f"{self.folder}/{name}.parquet")

        for name, row_count in map_concurrently(
            self.spark, [*csv, *tables], write_table
        ).items():
            self.written[name] = row_count
            log.info("%s: %d rows written under %s", name, row_count, self.folder)

    def add_note(self, key: str, text: str = "") -> None:
        """Store snapshot metadata, such as its source, in a marker file."""
        files.create_marker(self.spark, f"{self.folder}/_{key}", text)

    def note(self, key: str) -> str | None:
        return files.read_marker(self.spark, f"{self.folder}/_{key}")

    def mark_failed(self, names: Iterable[str]) -> None:
        """Mark table writes as failed so that readers fall back to the last successful versions."""
        for name in names:
            self.add_note(f"FAILED_{name}")

    def last_good(self, name: str) -> str | None:
        """Return the table's path, falling back to the latest earlier snapshot in which it is not marked failed."""
        if self.note(f"FAILED_{name}") is None:
            return f"{self.folder}/{name}"
        snapshots = iter_published_snapshots(self.spark, self.folder.rpartition("/")[0])
        previous = next(
            (snapshot for snapshot in snapshots if snapshot.folder < self.folder), None
        )
        return previous and previous.last_good(name)

    def csv(self, name: str, schema: StructType | str) -> DataFrame:
        folder = self.last_good(name)
        return (
            read_csv(self.spark, folder, schema)
            if folder
            else create_literal_df(self.spark, [], schema)
        )

    def has_table(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str, schema: StructType | str) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{name}.parquet", schema)


def _list_snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name) for name in files.children(spark, root) if name.isdecimal())


def iter_published_snapshots(spark: SparkSession, root: str) -> Iterator[Snapshot]:
    """Yield the published snapshots under ``root``, newest first."""
    for version in reversed(_list_snapshot_numbers(spark, root)):
        folder = f"{root}/{version:06d}"
        if files.exists(spark, f"{folder}/{PUBLISHED_MARKER}"):
            yield Snapshot(spark, folder)


def get_latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """Return the latest published snapshot under ``root``, or None if there is none."""
    return next(iter_published_snapshots(spark, root), None)


@contextmanager
def new_edition(spark: SparkSession, root: str | None) -> Iterator[Snapshot]:
    """Create the next snapshot and publish it if the block exits without an error.

    Without a ``root``, the output goes to a new path in the cluster's shared directory.
    """
    root = root or new_scratch_path(spark, "output")
    folder = f"{root}/{max(_list_snapshot_numbers(spark, root), default=0) + 1:06d}"
    files.create_marker(spark, f"{folder}/{STARTED_MARKER}")
    yield Snapshot(spark, folder)
    files.create_marker(spark, f"{folder}/{PUBLISHED_MARKER}")


def publish(
    spark: SparkSession,
    root: str | None,
    csv: Mapping[str, DataFrame] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> Snapshot:
    """Publish the given CSV and Parquet tables as one new snapshot."""
    with new_edition(spark, root) as snapshot:
        snapshot.write(csv, tables)
    return snapshot
