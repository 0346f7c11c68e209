"""List and read a landing directory on the executors, so ingestion scales with file count and size."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vereda.operators.numbering import assign_ids
from vereda.sources.record_ranges import read_in_chunks
from vereda.storage.worker_files import resolve_filesystem, iter_rows, walk

RANGE_BYTES = 4 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_HEAD_BYTES = 1 << 20

_WHOLE_FILE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "feed": pa.string(),
        "path": pa.string(),
        "content": pa.binary(),
    }
)


class LandedFiles(NamedTuple):
    """Files that fit in a single byte range, with their ``content``, and the chunks of any larger files."""

    whole: DataFrame
    pieces: DataFrame | None


def list_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    feed: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Recursively list the files in a directory without opening them, and assign IDs in arrival order.

    If ``feed`` is omitted, it is inferred from each file's parent directory name. Files larger than
    ``range_bytes`` will be split across tasks when read, which does not affect the result.
    """
    if range_bytes < 4 or range_bytes % 2:
        raise ValueError("a range must hold a byte order mark, and whole UTF-16 units")
    metadata_columns = {
        "feed": F.lit(feed) if feed else F.regexp_extract("path", r"([^/]+)/[^/]+$", 1),
        "landed_at": F.timestamp_millis("modified_ms"),
        "range_bytes": F.lit(range_bytes).cast("bigint"),
    }
    files_df = assign_ids(
        walk(spark, landing_dir).withColumns(metadata_columns),
        ["landed_at", "path"],
        "file_id",
    )
    return files_df.select(
        "file_id", "feed", "path", "landed_at", "length", "hidden", "range_bytes"
    )


def _read_content(file: dict) -> bytes | None:
    if file["hidden"]:
        return None if file["length"] else b""
    fs, path = resolve_filesystem(file["path"])
    with fs.open_input_stream(path, compression=None) as stream:
        if len(content := stream.read(file["length"])) < file["length"]:
            raise OSError(f"{file['path']} has become shorter since it was listed")
    return content


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file in iter_rows(batches):
        buffer.append(file | {"content": _read_content(file)})
        if (buffered_bytes := buffered_bytes + file["length"]) >= RANGE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _WHOLE_FILE_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _WHOLE_FILE_SCHEMA)


def read_landed_files(files_df: DataFrame) -> LandedFiles:
    """Read the listed files, targeting about ``TASK_BYTES`` per task.

    In-progress uploads have hidden file names. Their content is null, which is reported as ``unreadable``.
    """
    needs_split = (F.col("length") > F.col("range_bytes")) & ~F.col("hidden")
    bytes_to_read = F.when(F.col("hidden"), 0).otherwise(F.col("length"))
    cost_aggs = F.sum(bytes_to_read + _HEAD_BYTES), F.sum(
        F.floor(bytes_to_read / F.col("range_bytes")) + 1
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    costs = files_df.groupBy(needs_split).agg(*cost_aggs).collect()
    task_counts = {
        is_large: max(size // TASK_BYTES, min(num_ranges, parallelism))
        for is_large, size, num_ranges in costs
    }
    whole_df = files_df.where(~needs_split).repartition(task_counts.get(False, 1))
    chunks_df = (
        read_in_chunks(files_df.where(needs_split), task_counts[True])
        if True in task_counts
        else None
    )
    return LandedFiles(
        whole_df.mapInArrow(_read_whole_files, from_arrow_schema(_WHOLE_FILE_SCHEMA)),
        chunks_df,
    )
