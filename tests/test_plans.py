"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.support import INPUT_TABLES, get_file_scans, collect_tuples
from vereda.extract.files import STOCK
from vereda.registry import get_all_jobs
from vereda.sources.landing import list_landing_folder

# Jobs that trigger Spark actions before returning are covered by the tests of the operators they use.
EAGER_REPORTS = {
    *(
        "audit_summary",
        "publish_views",
        "export_views",
        "headline_kpis",
        "dashboard_from_exports",
    ),
    *("share_live_views", "migration_flows", "export_migration_views"),
}


def get_job_plan(spark, job, input_dir):
    return (
        get_all_jobs()[job](spark, input_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def get_job_scans(spark, job, input_dir):
    """Return the file scans a job executes before returning, keyed by input table."""
    with get_file_scans(spark) as scans:
        get_all_jobs()[job](spark, input_dir)
    return {
        name: [scan for scan in scans if f"{input_dir}/{name}.parquet" in scan]
        for name in INPUT_TABLES
    }


def test_feed_reads_only_its_own_files_from_landing_folder(spark, tmp_path):
    for feed, size in {"stock": 5, "survey": 500}.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "delivery.csv").write_text("x" * size)
    files_df = list_landing_folder(spark, str(tmp_path))
    # Delete the other feed's file so that any attempt to read it fails.
    (tmp_path / "survey" / "delivery.csv").unlink()
    assert collect_tuples(STOCK.blocks(files_df), "block") == [("xxxxx",)]
