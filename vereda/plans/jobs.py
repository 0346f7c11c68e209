"""Jobs for the refresh and its phases. They read the tables in ``data_dir`` and write to ``out_dir``.

A single-phase job first runs any upstream phase that has not yet published output there.
"""

from pyspark.sql import DataFrame, SparkSession

from vereda.clean.outputs import read_clean
from vereda.extract.raw import read_extracts
from vereda.operators.frames import count_rows_by_frame
from vereda.plans.incremental import merge_deliveries
from vereda.plans.refresh import Refresh, RefreshFailed, publish_shared_warehouse
from vereda.plans.restatements import OUTCOME_SCHEMA
from vereda.reports.publishing import EXPORTS, measure_exports
from vereda.sources.tables import Tables
from vereda.storage.editions import get_latest_snapshot
from vereda.storage.scratch import new_scratch_path
from vereda.warehouse.schema import TABLES


class _SimulatedCrash(Exception):
    """Raised to interrupt a refresh deliberately, simulating a crash."""


def _create_refresh(spark: SparkSession, data_dir: str, out_dir: str | None) -> Refresh:
    return Refresh(spark, data_dir, out_dir or new_scratch_path(spark, "refresh"))


def _run_phase(refresh: Refresh, phase: str, **dependencies: str) -> Refresh:
    """Run one phase, first running any ``dependencies`` (phase to output layer) that have no published snapshot."""
    for upstream_phase, layer in dependencies.items():
        if get_latest_snapshot(refresh.spark, f"{refresh.out_dir}/{layer}") is None:
            refresh.run(only=upstream_phase)
    refresh.run(only=phase)
    return refresh


def extract_all_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the eight raw extracts and return their row counts."""
    refresh = _run_phase(_create_refresh(spark, data_dir, out_dir), "extract")
    return count_rows_by_frame(read_extracts(refresh.current("raw")), "extract_name")


def clean_all_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the thirteen cleaned datasets from the saved extracts and return their row counts."""
    refresh = _run_phase(
        _create_refresh(spark, data_dir, out_dir), "clean", extract="raw"
    )
    return count_rows_by_frame(read_clean(refresh.current("clean")), "clean_name")


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cleaned datasets into a new warehouse and return the row counts of its fourteen tables."""
    warehouse = _run_phase(
        _create_refresh(spark, data_dir, out_dir), "load", extract="raw", clean="clean"
    ).warehouse()
    return count_rows_by_frame({name: warehouse[name] for name in TABLES}, "table_name")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: str | None = None,
    start: str | None = None,
    skip_documents: bool = False,
) -> DataFrame:
    """Run all phases, or the selected ones, and return metrics for the exported views."""
    refresh = _create_refresh(spark, data_dir, out_dir)
    refresh.run(only, start, skip_documents)
    return measure_exports(
        spark, get_latest_snapshot(spark, f"{refresh.out_dir}/exports")
    )


def resume_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after: str | None = "global_statistics",
) -> DataFrame:
    """Resume a refresh from the load phase and return the exported comparison view.

    To test recovery, a refresh is first run and interrupted once the table ``stop_after`` is
    written. Pass None to resume a refresh after a real failure.
    """
    refresh = _create_refresh(spark, data_dir, out_dir)

    def simulate_crash(table_name: str) -> None:
        if table_name == stop_after:
            raise _SimulatedCrash

    if stop_after is not None:
        try:
            Refresh(
                spark, data_dir, refresh.out_dir, on_table_written=simulate_crash
            ).run()
        except RefreshFailed as exc:
            if not isinstance(exc.__cause__, _SimulatedCrash):
                raise
    refresh.run(start="load")
    return refresh.current("exports").csv(
        "vw_international_comparison", EXPORTS["vw_international_comparison"].schema
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shared_name: str | None = None,
) -> DataFrame:
    """Extract and clean the source data, merge it into the warehouse, and re-export the views.

    The target is the warehouse under ``out_dir``, or the one in ``data_dir`` if none is published yet. Reports on
    ``out_dir`` reflect the merge, as do the tables and views shared with other sessions under ``shared_name``, if set.
    Returns the current state of every statistic, with the ``feed`` of its incoming record and the ``action`` taken:
    ``inserted``, ``restated``, ``confirmed`` or ``untouched``.
    """
    refresh = _create_refresh(spark, data_dir, out_dir)
    for phase in ("extract", "clean"):
        refresh.run(only=phase)
    clean_dfs = read_clean(
        refresh.current("clean"),
        ["countries", "statistics", "demographics", "survey", "derived_risks"],
    )
    increment = merge_deliveries(Tables(spark, data_dir), clean_dfs, refresh.out_dir)
    refresh.run(only="export")
    if shared_name:
        publish_shared_warehouse(spark, refresh.out_dir, shared_name)
    outcomes_df = increment.table("figure_outcomes", OUTCOME_SCHEMA)
    return (
        refresh.warehouse()["global_statistics"]
        .join(outcomes_df, "id", "left")
        .fillna({"action": "untouched"})
    )
