"""A Parquet table that a stream updates with exactly-once semantics.

Each micro-batch is published as a snapshot under its batch ID, so a batch replayed after a crash supersedes the
earlier attempt. The current rows are computed by merging all batches on read.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vereda.operators.dedup import keep_last
from vereda.operators.frames import as_schema, create_literal_df
from vereda.storage import files
from vereda.storage.editions import Snapshot, get_latest_snapshot, publish

Merge = Callable[[DataFrame], DataFrame]


def upsert_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda df: keep_last(df, keys, "batch_id")


def sum_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that sums the value columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in (*keys, "batch_id")
        ]
        return df.groupBy(*keys).agg(*sums)

    return merge


class BatchTable:
    """A table stored as micro-batches in ``folder``. It is append-only unless a ``merge`` function is given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Merge | None = None,
    ):
        self.spark = spark
        self.batches = f"{folder}/batches"
        self.schema = as_schema(schema)
        self.merge = merge

    def _publish(self, batch_id: int, df: DataFrame) -> Snapshot:
        batch_df = df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        return publish(
            self.spark, f"{self.batches}/{batch_id}", tables={"rows": batch_df}
        )

    def _newest_first(self) -> Iterator[Snapshot]:
        batch_ids = sorted(
            map(int, files.children(self.spark, self.batches)), reverse=True
        )
        return filter(
            None,
            (
                get_latest_snapshot(self.spark, f"{self.batches}/{batch_id}")
                for batch_id in batch_ids
            ),
        )

    def _merged(self, snapshots: list[Snapshot]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        paths = [f"{snapshot.folder}/rows.parquet" for snapshot in snapshots]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )
        return (self.merge(df) if self.merge and len(paths) > 1 else df).select(
            *self.schema.names
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one micro-batch and return the materialized copy, which is cheap to reuse."""
        return self._merged([self._publish(batch_id, df)])

    def read(self) -> DataFrame:
        """Return the table as of the latest written batch."""
        return self._merged(list(self._newest_first()))

    def last_batch(self) -> DataFrame:
        """Return only the latest batch, which is the full result in complete output mode."""
        return self._merged(list(islice(self._newest_first(), 1)))
