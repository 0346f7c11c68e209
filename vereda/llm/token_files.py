"""Flat token files: concatenated token ids with an end-of-document id after each document, and no index.

``count_tokens`` recovers the document boundaries. Files of any size are scanned in independent blocks, each
with one vectorised comparison. A prefix scan over the block summaries then gives each block the number of
documents that ended before it and the offset of the last separator, which resolves documents that span
blocks. Only separator offsets are shuffled, never the tokens.

Spark cannot read a byte range of a binary file, so I/O goes through ``pyarrow.fs``. The folder must be on a
filesystem that it also supports: a shared mount, HDFS, S3, GCS or Azure. Any other is rejected up front.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.llm.text_blocks import set_default_arrow_batch_size
from vereda.storage import files
from vereda.storage.scratch import stage
from vereda.storage.worker_files import (
    resolve_filesystem,
    validate_worker_path,
    iter_rows,
)

BLOCK_TOKENS = 1 << 22
# The scan has two levels, blocks within a stripe and stripes within a file, so a large file cannot overload one task.
BLOCKS_PER_STRIPE = 64

_BLOCK_SCHEMA = (
    "file string, file_tokens bigint, stripe bigint, block bigint, ends array<bigint>"
)


def write_token_files(
    encoded_df: DataFrame, folder: str, end_id: int, token_type: str = "<u2"
) -> DataFrame:
    """Write the ``token_ids`` of each partition to one file in a new folder, appending ``end_id`` to each row.

    Returns each row's ``doc_id``, ``file`` name and ``start`` token offset. Null ``token_ids`` are written
    as an empty document. An id that overflows ``token_type`` raises an error. Each file is written under a
    temporary name and renamed when complete, and task retries are idempotent.
    """
    folder = validate_worker_path(encoded_df.sparkSession, folder)
    files.create_marker(encoded_df.sparkSession, f"{folder}/_STARTED")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (fs, path), file_name = (
            resolve_filesystem(folder),
            f"part-{TaskContext.get().partitionId():06d}.bin",
        )
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        tokens_written = 0
        arrow_type = pa.from_numpy_dtype(np.dtype(token_type).type)
        with fs.open_output_stream(temp_path) as stream:
            for batch in chain([first_batch], batches):
                ids, offsets = arrays.get_values_and_offsets(
                    batch["token_ids"].cast(pa.list_(arrow_type))
                )
                stream.write(
                    np.insert(ids, offsets[1:], end_id).astype(token_type, copy=False)
                )
                starts = tokens_written + offsets[:-1] + np.arange(len(batch))
                tokens_written += len(ids) + len(batch)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [file_name] * len(batch),
                        "start": starts,
                    }
                )
        fs.move(temp_path, f"{path}/{file_name}")

    set_default_arrow_batch_size(encoded_df.sparkSession)
    sorted_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), "token_ids"
    ).sortWithinPartitions("doc_id", "token_ids")
    return stage(
        sorted_df.mapInArrow(
            write_partition, "doc_id bigint, file string, start bigint"
        )
    )


def _list_stripes(
    spark: SparkSession, folder: str, token_bytes: int, stripe_tokens: int
) -> DataFrame:
    """Return one row, and about one partition, per stripe of each file. Only file metadata is read."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(validate_worker_path(spark, folder))
    )
    listing = listing.selectExpr(
        "path AS file", f"length DIV {token_bytes} AS file_tokens"
    ).filter("file_tokens > 0")
    stripes = listing.withColumn(
        "stripe", F.expr(f"explode(sequence(0, (file_tokens - 1) DIV {stripe_tokens}))")
    )
    num_stripes, estimated_tokens = stripes.agg(
        F.count("*"), F.sum(F.least("file_tokens", F.lit(stripe_tokens)))
    ).first()
    num_partitions = max(
        (estimated_tokens or 0) // stripe_tokens + 1,
        min(num_stripes, 2 * spark.sparkContext.defaultParallelism),
    )
    return stripes.repartition(num_partitions)


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files under ``folder``. ``token_type`` is the NumPy dtype of the ids.

    ``document`` is the zero-based index within the ``file``, ``start`` is the offset of the first token,
    and ``n_tokens`` excludes the separator. Two consecutive separators delimit an empty document. Tokens
    after the last separator form a document with ``terminated`` false; a truncated final token is ignored.
    Empty files and folders yield no rows, and names that begin with ``_`` or ``.`` are skipped.
    """
    token_bytes = np.dtype(token_type).itemsize
    stripe_tokens = block_tokens * BLOCKS_PER_STRIPE

    def scan_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe in iter_rows(batches):
            (fs, path), file_tokens = (
                resolve_filesystem(stripe["file"]),
                stripe["file_tokens"],
            )
            stripe_start = stripe["stripe"] * stripe_tokens
            with fs.open_input_file(path) as file:
                for block_start in range(
                    stripe_start,
                    min(stripe_start + stripe_tokens, file_tokens),
                    block_tokens,
                ):
                    count = min(block_tokens, file_tokens - block_start)
                    tokens = np.frombuffer(
                        file.read_at(count * token_bytes, block_start * token_bytes),
                        token_type,
                        count,
                    )
                    ends = block_start + np.flatnonzero(tokens == end_id)
                    if block_start + count == file_tokens and tokens[-1] != end_id:
                        ends = np.append(ends, file_tokens)
                    row = {
                        name: [value]
                        for name, value in {
                            **stripe,
                            "block": block_start // block_tokens,
                        }.items()
                    }
                    yield pa.record_batch(
                        {
                            **row,
                            "ends": arrays.list_column(ends, np.array([0, len(ends)])),
                        }
                    )

    def with_prefix_aggregates(
        df: DataFrame, level: str, *partition_cols: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(level)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_docs = F.coalesce(F.sum("ended").over(preceding_window), F.lit(0))
        return df.withColumns(
            {
                f"ended_before_{level}": preceding_docs,
                f"last_before_{level}": F.max("last").over(preceding_window),
            }
        )

    blocks = _list_stripes(spark, folder, token_bytes, stripe_tokens).mapInArrow(
        scan_stripes, _BLOCK_SCHEMA
    )
    blocks = stage(
        blocks.withColumns({"ended": F.size("ends"), "last": F.array_max("ends")})
    )
    stripes = blocks.groupBy("file", "stripe").agg(
        F.sum("ended").alias("ended"), F.max("last").alias("last")
    )
    stripes = with_prefix_aggregates(stripes, "stripe", "file").drop("ended", "last")
    blocks = with_prefix_aggregates(blocks, "block", "file", "stripe").join(
        stripes, ["file", "stripe"]
    )
    previous_ends = F.array_prepend(
        "ends", F.coalesce("last_before_block", "last_before_stripe", F.lit(-1))
    )
    bounds = F.arrays_zip(
        F.slice(previous_ends, 1, F.size("ends")).alias("previous"),
        F.col("ends").alias("end"),
    )
    return blocks.select("*", F.posexplode(bounds).alias("place", "bounds")).selectExpr(
        "file",
        "ended_before_stripe + ended_before_block + place AS document",
        "bounds.previous + 1 AS start",
        "bounds.end - bounds.previous - 1 AS n_tokens",
        "bounds.end < file_tokens AS terminated",
    )
