"""Shuffle billions of small records by packing many of them into each row.

A Spark row is several times larger than a hash and an id. To avoid that overhead, each task packs all
its records for one *bucket* into a single binary value, a *parcel*, and the receiving task concatenates
the bucket's parcels into one NumPy array. The bucket count scales with the corpus size, and senders
pre-aggregate records by key.

At scale, a hot key present in every sender could still overflow its bucket, and parcels would shrink to
single records. So when the bucket count exceeds a sender's fan-out limit, the shuffle runs in several stages.
Each stage resolves one more digit of the bucket id, and ends at a *relay* that receives only from the senders
whose ids match it in the other digits. A relay receives as much data as a bucket, and aggregates by key again.
The number of records per key in a group then grows with the number of stages, not the number of blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.llm.text_blocks import BLOCK_BYTES, TextBlock, texts

PARCEL_SCHEMA = "bucket int, records binary"
# Above this many buckets, each task processes several buckets sequentially.
MAX_TASKS = 1 << 17


@dataclass(frozen=True)
class ShuffleStage:
    """One shuffle stage, after which each bucket's records are distributed over ``spread`` destinations."""

    spread: int

    @property
    def is_last(self) -> bool:
        return self.spread == 1

    def stops(self, bucket_ids: np.ndarray, sender_id: int) -> np.ndarray:
        """Return the destination ids of a sender's records for the given buckets. Preserves sort order."""
        return (
            bucket_ids
            if self.is_last
            else bucket_ids - bucket_ids % self.spread + sender_id % self.spread
        )


@dataclass(frozen=True)
class ShuffleConfig:
    """Limits on how much text a task processes at a time and on its fan-out. These do not affect results."""

    block_bytes: int = BLOCK_BYTES
    bucket_bytes: int = 8 << 20
    fan_out: int = 1 << 14

    def buckets(self, spark: SparkSession, text_bytes: int) -> int:
        """Return the number of buckets to use for ``text_bytes`` of input text."""
        return max(
            text_bytes // self.bucket_bytes + 1, spark.sparkContext.defaultParallelism
        )

    def hops(self, num_buckets: int) -> list[ShuffleStage]:
        """Plan the fewest shuffle stages that reach ``num_buckets`` buckets, using the same fan-out in each."""
        if self.fan_out < 2:
            raise ValueError(
                f"a sender must be able to reach at least two stops, not {self.fan_out}"
            )
        num_stages = next(n for n in count(1) if self.fan_out**n >= num_buckets)
        base = next(base for base in count(1) if base**num_stages >= num_buckets)
        return [
            ShuffleStage(base**exponent) for exponent in reversed(range(num_stages))
        ]


def total_bytes(corpus: DataFrame) -> int:
    return corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select texts with a non-null id, adding a ``text_hash`` to distinguish different texts that share an id."""
    return (
        texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("text_hash", F.xxhash64("text"))
    )


def sort_partitions(df: DataFrame) -> DataFrame:
    """Sort within partitions so that a task retried after executor loss produces the same blocks and parcels."""
    return df.sortWithinPartitions("doc_id", "text_hash")


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` number. The number of a block's first row uniquely identifies that block."""
    return df.withColumn("row", F.monotonically_increasing_id())


def get_sender_id(block: TextBlock) -> int:
    """Return a uniformly distributed id for a block by hashing its first ``row`` number."""
    return arrays.mix64(block.rows["row"][:1].to_numpy()).item()


def get_destination_id(parcels: pa.Table) -> int:
    """Return the id of the relay or bucket that received these parcels."""
    return parcels["bucket"][0].as_py()


def bucket_of(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket id using its upper 32 bits. Preserves sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PARCEL_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = arrays.find_runs(bucket_ids[order])
    parcels = arrays.binary_column(
        records.take(order), arrays.lengths_to_offsets(lengths)
    )
    return pa.record_batch({"bucket": bucket_ids[order[starts]], "records": parcels})


def pack_by_document(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack records into parcels, hash-partitioned by ``doc_id``."""
    return pack(records, bucket_of(arrays.mix64(records["doc_id"]), num_buckets))


def unpack(parcels: arrays.ArrowColumn, dtype: np.dtype) -> np.ndarray:
    return arrays.get_bytes_and_offsets(parcels)[0].view(dtype)


def group_by_bucket(parcels: DataFrame, num_buckets: int) -> GroupedData:
    """Group parcels by bucket, assigning buckets to tasks round-robin to avoid the skew of hash partitioning."""
    return parcels.repartitionById(min(num_buckets, MAX_TASKS), "bucket").groupBy(
        "bucket"
    )


def route_to_buckets(
    parcels: DataFrame,
    num_buckets: int,
    stages: Sequence[ShuffleStage],
    relay: Callable[[ShuffleStage, pa.Table], pa.Table],
) -> GroupedData:
    """Route parcels through the remaining stages to their buckets. ``relay`` aggregates and forwards each group."""
    grouped = group_by_bucket(parcels, num_buckets)
    if not stages:
        return grouped

    def forward_parcels(group: pa.Table) -> pa.Table:
        # Parcels arrive in arbitrary order, so sort them to keep tie-breaking deterministic across task retries.
        return relay(stages[0], group.sort_by("records"))

    return route_to_buckets(
        grouped.applyInArrow(forward_parcels, parcels.schema),
        num_buckets,
        stages[1:],
        relay,
    )
