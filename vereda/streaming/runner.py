"""Run checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vereda.sources.tables import Tables
from vereda.storage.scratch import new_scratch_path
from vereda.streaming.batch_table import BatchTable, Merge

FILES_PER_BATCH = 1000

# Late data must not be dropped, so there is no watermark and state never expires. State is
# therefore stored in RocksDB rather than on the executor heap, with changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings to queries started in this block."""
    defaults = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in STATE_STORE_DEFAULTS.items()
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamRun:
    """Manages the sources, checkpoints and output tables of a streaming job. Reuse ``out_dir`` to resume it."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        files_per_batch: int,
    ):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.folder = out_dir or new_scratch_path(spark, "stream")
        self.files_per_batch = files_per_batch
        self._writers: list[DataStreamWriter] = []

    def source(self, name: str) -> DataFrame:
        return self.tables.stream(name, self.files_per_batch)

    def table(
        self, name: str, schema: StructType | str, merge: Merge | None = None
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def sink(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        write_batch: Callable[[int, DataFrame], object],
    ) -> None:
        """Register a ``foreachBatch`` sink that calls ``write_batch`` with each micro-batch's ID and DataFrame."""
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        self._writers.append(
            writer.foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_id, batch_df)
            )
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with _use_state_store_defaults(self.spark):
            queries = [
                writer.trigger(availableNow=True).start() for writer in self._writers
            ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
