"""Catalog tables shared across sessions, bucketed and partitioned to speed up joins and scans.

Data files are published as snapshots under one location, and the catalog holds only external tables that point to
them. Replacing a table therefore deletes nothing, and running queries finish on the old files. Each snapshot
stores the DDL of its tables, so a process with a separate catalog can register them too.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently
from vereda.storage import files
from vereda.storage.editions import (
    Snapshot,
    get_latest_snapshot,
    new_edition,
    iter_published_snapshots,
)

# A single task sorts, groups and joins an entire bucket, using on the order of a hundred bytes per row.
ROWS_PER_BUCKET = 1_000_000
# The highest power of two that Spark accepts by default.
MAX_BUCKETS = 65_536
MAX_PARTITIONS = 1000
# Each bucket is read by one task, so bucketing is skipped if a bucket exceeds this multiple of the expected size.
MAX_BUCKET_SKEW = 4

_AREA = "shared"
_DATABASE = "DATABASE"
_BUCKETS = "BUCKETS"
_SOURCE = "SOURCE"
# Table property that marks a table as registered by this module and stores its data path.
_FOLDER = "vereda.folder"


@dataclass(frozen=True)
class Layout:
    """Physical table layout: an optional join key to bucket and sort by, and an optional partition column."""

    bucket_key: str | None = None
    partition_key: str | None = None

    def suited_to(self, rows: DataFrame, buckets: int) -> "Layout":
        """Return this layout without bucketing if the key is skewed, or partitioning if cardinality is too high."""
        layout = self
        if self.bucket_key and buckets > MAX_BUCKET_SKEW:
            bucket_sizes = rows.groupBy(
                F.pmod(F.hash(self.bucket_key), F.lit(buckets))
            ).count()
            max_bucket_rows, total_rows = (
                bucket_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
            )
            if max_bucket_rows > MAX_BUCKET_SKEW * max(
                ROWS_PER_BUCKET, total_rows / buckets
            ):
                layout = replace(layout, bucket_key=None)
        if (
            self.partition_key
            and rows.agg(F.approx_count_distinct(self.partition_key)).first()[0]
            > MAX_PARTITIONS
        ):
            layout = replace(layout, partition_key=None)
        return layout

    def declaration(self, rows: DataFrame, buckets: int) -> str:
        clauses = [
            f"({', '.join(f'`{name}` {dtype}' for name, dtype in rows.dtypes)}) USING parquet"
        ]
        if self.partition_key:
            clauses.append(f"PARTITIONED BY (`{self.partition_key}`)")
        if self.bucket_key:
            clauses.append(
                f"CLUSTERED BY (`{self.bucket_key}`) SORTED BY (`{self.bucket_key}`) INTO {buckets} BUCKETS"
            )
        return " ".join(clauses)


def compute_bucket_count(rows: int) -> int:
    """Return the bucket count for a row count. It is a power of two, so it rarely changes as a table grows."""
    return min(MAX_BUCKETS, max(4, 1 << (rows // ROWS_PER_BUCKET).bit_length()))


class SharedTables:
    """The external tables of one ``database`` in the session catalog, stored under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database is named with letters, digits and underscores, not {database!r}"
            )
        self.spark = spark
        self.database = database
        self.root = files.qualify_path(spark, f"{location}/{_AREA}")

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SharedTables | None":
        """Return the tables published under ``location``, or None if there are none."""
        snapshot = get_latest_snapshot(spark, f"{location}/{_AREA}")
        return snapshot and cls(spark, snapshot.note(_DATABASE), location)

    def full_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _spare_name(self, table: str) -> str:
        return self.full_name(f"{table}_{uuid.uuid4().hex}")

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{root}}",
            root=f"{self.root}/own",
        )

    def _registered_folder(self, table: str) -> str | None:
        """Return the table's data path from the catalog, or None if this module did not register it."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}").collect()
        ).get(_FOLDER)

    def _is_known(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def _write(
        self,
        snapshot: Snapshot,
        table: str,
        rows: DataFrame,
        layout: Layout,
        buckets: int,
    ) -> None:
        table_path = f"{snapshot.folder}/{table}.parquet"
        layout = layout.suited_to(rows, buckets)
        if key := layout.bucket_key:
            # Spark uses the same hash for repartitioning and bucketing, so each task writes one bucket.
            writer = (
                rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            )
            staging_table = self._spare_name(table)
            writer.saveAsTable(
                staging_table,
                "parquet",
                partitionBy=layout.partition_key,
                path=table_path,
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            rows.write.parquet(table_path, partitionBy=layout.partition_key)
        snapshot.add_note(f"TABLE_{table}", layout.declaration(rows, buckets))

    def _register(self, snapshot: Snapshot, table: str) -> None:
        """Register the table under a staging name, then swap it in so that it is only briefly unavailable."""
        ddl = snapshot.note(f"TABLE_{table}")
        staging_table = self._spare_name(table)
        create_sql = f"CREATE TABLE {staging_table} {ddl} LOCATION {{folder}} TBLPROPERTIES ('{_FOLDER}' = {{folder}})"
        self.spark.sql(create_sql, folder=f"{snapshot.folder}/{table}.parquet")
        if "PARTITIONED BY" in ddl:
            self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.full_name(table)}")

    def _edition_of(self, table: str) -> Snapshot | None:
        return next(
            (
                s
                for s in iter_published_snapshots(self.spark, self.root)
                if s.has_table(table)
            ),
            None,
        )

    def buckets(self) -> int:
        """Return the bucket count of the latest snapshot."""
        return int(get_latest_snapshot(self.spark, self.root).note(_BUCKETS))

    def source(self) -> str | None:
        """Return the latest snapshot's source, if it recorded one and was published to this database."""
        snapshot = get_latest_snapshot(self.spark, self.root)
        return (
            snapshot.note(_SOURCE)
            if snapshot and snapshot.note(_DATABASE) == self.database
            else None
        )

    def is_intact(self, table: str) -> bool:
        """Return whether the table is published here and its catalog entry, if any, points to its latest snapshot."""
        if (snapshot := self._edition_of(table)) is None:
            return False
        return (
            not self._is_known(table)
            or self._registered_folder(table) == f"{snapshot.folder}/{table}.parquet"
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout],
        buckets: int = 0,
        source: str | None = None,
    ) -> None:
        """Write the tables and register them once all writes succeed. Other tables are unchanged.

        ``buckets`` defaults to the previous snapshot's count, so joins with existing tables still avoid a shuffle.
        Raises if a name belongs to a table not registered by this module, since dropping it could delete its data.
        """
        buckets = buckets or self.buckets()
        if conflicts := [
            table
            for table in tables
            if self._is_known(table) and not self._registered_folder(table)
        ]:
            raise ValueError(
                f"the database {self.database} already has other tables called {', '.join(conflicts)}"
            )
        self._create_database()
        with new_edition(self.spark, self.root) as snapshot:

            def write_table(table: str) -> None:
                self._write(
                    snapshot,
                    table,
                    tables[table],
                    layouts.get(table, Layout()),
                    buckets,
                )

            map_concurrently(self.spark, tables, write_table)
            snapshot.add_note(_DATABASE, self.database)
            snapshot.add_note(_BUCKETS, str(buckets))
            if source:
                snapshot.add_note(_SOURCE, source)
        for table in tables:
            self._register(snapshot, table)

    def append(self, table: str, rows: DataFrame, layout: Layout = Layout()) -> None:
        """Append rows in place as new files, preserving the table's bucketing and partitioning."""
        rows = (
            rows.repartition(self.buckets(), layout.bucket_key)
            if layout.bucket_key
            else rows
        )
        rows.select(self[table].columns).write.insertInto(self.full_name(table))

    def __getitem__(self, table: str) -> DataFrame:
        """Return the catalog table, registering it if needed. On a name conflict, read its files without bucketing."""
        if (snapshot := self._edition_of(table)) is None:
            raise FileNotFoundError(
                f"no edition under {self.root} holds the table {table}"
            )
        if not self._is_known(table):
            self._create_database()
            self._register(snapshot, table)
        if self._registered_folder(table) != (
            table_path := f"{snapshot.folder}/{table}.parquet"
        ):
            return snapshot.table(
                table, snapshot.note(f"TABLE_{table}").partition(" USING ")[0][1:-1]
            )
        return self.spark.table(self.full_name(table))
