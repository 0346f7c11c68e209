"""Load-tracking metadata that keeps an incremental refresh from ingesting the same record twice.

Each full load and increment writes two tables in the same snapshot as its data: ``profiles``, the survey profiles
it loaded, and ``statistic_feeds``, the complete statistic-to-feed mapping after that run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vereda.operators.frames import create_literal_df
from vereda.sources.tables import SCHEMAS, Tables
from vereda.storage.editions import Snapshot, iter_published_snapshots
from vereda.warehouse.model import WAREHOUSE_DIR, LOADED


class Ledger:
    """Load history of the warehouse under ``out_dir``, starting from its most recent full load."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.editions: list[Snapshot] = []
        self.starts_with_full_load = False
        for snapshot in iter_published_snapshots(spark, f"{out_dir}/{WAREHOUSE_DIR}"):
            self.editions.append(snapshot)
            if snapshot.note(LOADED) is not None:
                self.starts_with_full_load = True
                break

    def _paths(self, table_name: str) -> list[str]:
        return [
            f"{snapshot.folder}/{table_name}.parquet"
            for snapshot in self.editions
            if snapshot.has_table(table_name)
        ]

    def _read(self, paths: list[str], schema: StructType | str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def profiles(self, schema: StructType) -> DataFrame:
        return self._read(self._paths("profiles"), schema)

    def statistic_feeds(self, tables: Tables) -> DataFrame:
        """Return the latest statistic-to-feed mapping.

        The mapping in ``tables`` is only a fallback, since a full load invalidates the ids it refers to.
        """
        if (paths := self._paths("statistic_feeds")) or self.starts_with_full_load:
            return self._read(paths[:1], SCHEMAS["statistic_feeds"])
        return tables.or_empty("statistic_feeds")
