"""Executor-side file access from Python, for distributed directory listing and byte-range reads.

Spark's readers keep their file listing on the driver and cannot read part of a binary file. These helpers use
``pyarrow.fs``, which accesses shared mounts, HDFS, S3, GCS and Azure with the credentials of the executor's host.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from vereda.operators.frames import create_literal_df, union_all
from vereda.storage import files
from vereda.storage.scratch import stage

# Maps Hadoop URI schemes to their Arrow equivalents.
SCHEMES = {
    **{
        scheme: scheme
        for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
    },
    "s3a": "s3",
    "s3n": "s3",
}
FOLDERS_PER_TASK = 100

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = (
    "path string, hidden boolean, is_folder boolean, length bigint, modified_ms bigint"
)


def split_arrow_uri(path: str) -> tuple[str, str]:
    """Split a qualified path into an Arrow root URI and the path within it. Raises if the scheme is unsupported."""
    scheme, authority, uri_path = re.fullmatch(
        r"([^:/]*):?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if scheme not in SCHEMES:
        raise ValueError(
            f"executors cannot open {path}; use one of the schemes {', '.join(SCHEMES)}"
        )
    return f"{SCHEMES[scheme]}://{authority}/", uri_path


def validate_worker_path(spark: SparkSession, path: str) -> str:
    """Return the qualified path that ``resolve_filesystem`` expects, failing fast on unsupported schemes."""
    qualified_path = files.qualify_path(spark, path)
    split_arrow_uri(qualified_path)
    return qualified_path


@cache
def _get_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for a qualified path, and the path within it."""
    root, uri_path = split_arrow_uri(path)
    fs, prefix = _get_filesystem(root)
    return fs, prefix.rstrip("/") + uri_path


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over record batch rows as dicts. Intended for work items, such as files to read."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _build_entry(path: str, hidden: bool, info: FileInfo) -> dict:
    metadata = {
        "length": info.size or 0,
        "modified_ms": (info.mtime_ns or 0) // 1_000_000,
    }
    return {
        "path": path,
        "hidden": hidden,
        "is_folder": info.type == FileType.Directory,
        **metadata,
    }


def _iter_entries(path: str, hidden: bool) -> Iterator[dict]:
    fs, fs_path = resolve_filesystem(path)
    if (path_info := fs.get_file_info(fs_path)).is_file:
        yield _build_entry(path, hidden, path_info)
        return
    # An upload's hidden staging directory is removed on completion, possibly after its parent was listed.
    for info in fs.get_file_info(FileSelector(fs_path, allow_not_found=hidden)):
        # Skip the checksum files Hadoop writes next to local files, as its own listing does.
        if not re.fullmatch(r"\..+\.crc", name := info.base_name):
            yield _build_entry(
                f"{path.rstrip('/')}/{name}",
                hidden or name.startswith(("_", ".")),
                info,
            )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(_iter_entries(**row) for row in iter_rows(batches))
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk))


def walk(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path``, ``length``, ``modified_ms`` and ``hidden`` flag of every file in a directory.

    A file is hidden if its name or an intermediate directory's name starts with ``_`` or ``.``. The traversal is
    breadth-first and keeps pending directories in a DataFrame, so only their count reaches the driver.
    """
    frontier = create_literal_df(
        spark,
        [(validate_worker_path(spark, folder), False)],
        "path string, hidden boolean",
    )
    level_dfs, num_dirs = [], 1
    while num_dirs:
        num_tasks = max(
            num_dirs // FOLDERS_PER_TASK,
            min(num_dirs, spark.sparkContext.defaultParallelism),
        )
        level_dfs.append(
            stage(
                frontier.repartition(num_tasks).mapInArrow(_list_folders, _ENTRY_SCHEMA)
            )
        )
        frontier = level_dfs[-1].filter("is_folder").select("path", "hidden")
        num_dirs = frontier.count()
    return union_all(level_dfs).filter("NOT is_folder").drop("is_folder")
