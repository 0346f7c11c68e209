"""Materialize intermediate results in the cluster's shared directory.

A DataFrame that is reused or built iteratively is written to Parquet and read back. This truncates
its lineage, survives executor loss, and gives the optimizer accurate size statistics for join planning.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vereda.session import is_local_mode
from vereda.sources.parquet import read_parquet, write_parquet
from vereda.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vereda-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reread(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> tuple[DataFrame, int]:
    row_count = write_parquet(df, folder, partition_by)
    files.remove_at_exit(df.sparkSession, folder)
    return read_parquet(df.sparkSession, folder, df.schema), row_count


def stage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Eagerly materialize a DataFrame for the lifetime of the application and return it with its row count."""
    return _write_and_reread(df, new_scratch_path(df.sparkSession, "staged"))


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize a DataFrame for the lifetime of the application and return it.

    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    return _write_and_reread(
        df, new_scratch_path(df.sparkSession, "staged"), partition_by
    )[0]


class Workspace:
    """Stages tables that are deleted when the enclosing ``workspace`` block exits."""

    def __init__(self, folder: str):
        self.folder = folder

    def stage_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        return _write_and_reread(df, f"{self.folder}/{uuid.uuid4().hex}")

    def stage(self, df: DataFrame) -> DataFrame:
        return self.stage_counted(df)[0]


_active_cleanup_scopes: dict[SparkSession, list[str]] = {}
_active_cleanup_scopes_lock = threading.Lock()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last active scope, in any thread, exits."""
    with _active_cleanup_scopes_lock:
        _active_cleanup_scopes.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _active_cleanup_scopes_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, _active_cleanup_scopes[spark].pop())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a temporary workspace so that a multi-step job needs shuffle space only for its largest step.

    Each step's shuffle files are deleted once its table is written, and the tables are deleted when
    the block exits. Use the module-level ``stage`` for results that must outlive the block.
    """
    folder = new_scratch_path(spark, "work")
    try:
        with _enable_shuffle_cleanup(spark):
            yield Workspace(folder)
    finally:
        files.remove_scratch(spark, folder)
