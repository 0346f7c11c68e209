"""Tests for the full refresh, its individual phases and failure recovery."""

import json
import logging
from collections import Counter
from pathlib import Path

import pytest

from tests.by_hand import refresh as by_hand
from tests.support import (
    assert_same_rows,
    get_file_scans,
    published,
    read_table,
    collect_dicts,
    get_shuffle_keys,
    collect_tuples,
)
from vereda.clean.jobs import clean_statistics
from vereda.clean.outputs import REMOVAL_REPORT_SCHEMA
from vereda.load.jobs import load_statistics
from vereda.plans import jobs
from vereda.plans.refresh import PHASES, Refresh, RefreshFailed, select_phases
from vereda.reports import views
from vereda.warehouse.constraints import find_all_violations
from vereda.warehouse.model import Warehouse
from vereda.warehouse.schema import TABLES


def get_table_row_counts(spark, out_dir):
    return {name: len(published(spark, out_dir / "warehouse", name)) for name in TABLES}


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_clean_statistics(spark, data):
    assert_same_rows(clean_statistics(spark, data), by_hand.clean_statistics(data))


def test_loaded_statistics_are_appended_and_audited(spark, data, tmp_path):
    expected = by_hand.load_statistics(data)
    assert_same_rows(load_statistics(spark, data, str(tmp_path)), expected)
    existing_ids = [row["id"] for row in read_table(data, "global_statistics")]
    new_ids = [
        max(existing_ids, default=0) + 1 + offset
        for offset in range(sum(row["matched_by"] != "none" for row in expected))
    ]
    assert (
        sorted(row["id"] for row in published(spark, tmp_path, "global_statistics"))
        == sorted(existing_ids) + new_ids
    )
    assert (
        sorted(row["affected_id"] for row in published(spark, tmp_path, "audit"))
        == new_ids
    )


def test_phases_run_individually(spark, data, tmp_path):
    expected = by_hand.ReferenceRefresh(data, tmp_path / "by_hand")
    out_dir = str(tmp_path / "out")
    assert (
        dict(jobs.extract_all_sources(spark, data, out_dir).collect()) == expected.raw
    )
    assert (
        dict(jobs.clean_all_sources(spark, data, out_dir).collect()) == expected.clean
    )
    assert (
        dict(jobs.load_warehouse(spark, data, out_dir).collect()) == expected.warehouse
    )
    assert_same_rows(
        jobs.full_refresh(spark, data, out_dir, start="publish"), expected.exports
    )


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    """Run one uninterrupted refresh and return its output directory and result rows."""
    out_dir = tmp_path_factory.mktemp("refreshed")
    return out_dir, collect_dicts(jobs.full_refresh(spark, awkward, str(out_dir)))


def test_loaded_warehouse_satisfies_constraints_and_has_sequential_ids(
    spark, awkward, refreshed
):
    out_dir, _ = refreshed
    assert (
        find_all_violations(Refresh(spark, awkward, str(out_dir)).warehouse()).collect()
        == []
    )
    for name, table in TABLES.items():
        ids = sorted(
            row[table.key] for row in published(spark, out_dir / "warehouse", name)
        )
        assert ids and ids == list(range(1, len(ids) + 1))


def test_every_loaded_row_has_a_document_with_all_columns(spark, refreshed):
    out_dir, _ = refreshed
    for name, row_count in get_table_row_counts(spark, out_dir).items():
        lines = [
            line
            for path in (out_dir / "documents/000001" / name).glob("*.json")
            for line in path.read_bytes().splitlines()
        ]
        assert [list(json.loads(line)) for line in lines] == [
            TABLES[name].columns
        ] * row_count


def test_removal_report_row_counts_reconcile(spark, awkward, refreshed, tmp_path):
    expected = by_hand.ReferenceRefresh(awkward, tmp_path)
    report = (
        Refresh(spark, awkward, str(refreshed[0]))
        .current("clean")
        .csv("removal_report", REMOVAL_REPORT_SCHEMA)
        .collect()
    )
    assert len(report) == 8
    counts_by_source = Counter(
        row["source"] for row in by_hand.clean_statistics(awkward)
    )
    sources = {
        "net_migration": "WB_API",
        "wide_indicator": "WB_CSV",
        "population": "WORLDPOP",
    }
    clean_counts = expected.clean | {
        name: counts_by_source[source] for name, source in sources.items()
    }
    for name, input_rows, invalid_rows, duplicate_rows, output_rows in report:
        assert (input_rows, output_rows) == (expected.raw[name], clean_counts[name])
        assert (
            invalid_rows + duplicate_rows + output_rows == input_rows
            and min(invalid_rows, duplicate_rows) >= 0
        )


@pytest.mark.parametrize(
    "phases", [{"only": "publish"}, {"start": "publish", "skip_documents": True}]
)
def test_every_view_is_computed_and_counted_once(
    spark, awkward, refreshed, caplog, settings, phases
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    with caplog.at_level(logging.INFO, "vereda"), get_file_scans(spark) as scans:
        Refresh(spark, awkward, str(refreshed[0])).run(**phases)
    logged_views = [
        message.partition(":")[0]
        for message in caplog.messages
        if message.startswith("vw_")
    ]
    assert sorted(logged_views) == sorted(views.BASE_VIEWS)
    assert sum("migration_risk.parquet" in scan for scan in scans) == 1


def test_refreshed_shared_warehouse_joins_facts_without_shuffle(
    spark, awkward, refreshed, as_if_large
):
    refresh = Refresh(spark, awkward, str(refreshed[0]), shared_name="loaded")
    refresh.run(only="publish")
    unbucketed_df, bucketed_df = map(
        views.demographics,
        (refresh.warehouse(), Warehouse.open(spark, f"{refresh.out_dir}/live")),
    )
    assert "migrant_id" in get_shuffle_keys(
        unbucketed_df
    ) and "migrant_id" not in get_shuffle_keys(bucketed_df)
    assert collect_tuples(bucketed_df) == collect_tuples(unbucketed_df) != []


def test_full_refresh_is_idempotent(spark, awkward, refreshed):
    out_dir, first_result = refreshed
    row_counts = get_table_row_counts(spark, out_dir)
    assert_same_rows(jobs.full_refresh(spark, awkward, str(out_dir)), first_result)
    assert get_table_row_counts(spark, out_dir) == row_counts


def test_resumed_refresh_matches_uninterrupted_run(spark, awkward, refreshed, tmp_path):
    out_dir = tmp_path / "out"
    comparison_df = jobs.resume_refresh(spark, awkward, str(out_dir))
    assert_same_rows(
        comparison_df,
        by_hand.ReferenceRefresh(awkward, tmp_path / "by_hand").comparison,
    )
    assert get_table_row_counts(spark, out_dir) == get_table_row_counts(
        spark, refreshed[0]
    )
    partial_outputs = {path.name for path in (out_dir / "warehouse/000001").iterdir()}
    assert (
        "global_statistics.parquet" in partial_outputs
        and not {"migrations.parquet", "_PUBLISHED"} & partial_outputs
    )


def test_partial_warehouse_is_never_read_and_completed_phases_are_not_rerun(
    spark, awkward, refreshed, tmp_path
):
    def simulate_write_failure(table):
        if table == "migration_risk":
            raise OSError("the disk is full")

    with pytest.raises(RefreshFailed, match="load phase"):
        Refresh(
            spark, awkward, str(tmp_path), on_table_written=simulate_write_failure
        ).run()
    with pytest.raises(RefreshFailed, match="export phase"):
        Refresh(spark, awkward, str(tmp_path)).run(only="export")
    mtimes_before = get_file_mtimes(tmp_path / "raw"), get_file_mtimes(
        tmp_path / "clean"
    )
    jobs.resume_refresh(spark, awkward, str(tmp_path), stop_after=None)
    assert (
        get_file_mtimes(tmp_path / "raw"),
        get_file_mtimes(tmp_path / "clean"),
    ) == mtimes_before
    assert get_table_row_counts(spark, tmp_path) == get_table_row_counts(
        spark, refreshed[0]
    )


def test_missing_input_warns_and_loads_seed_catalogs(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "vereda.plans"):
        row_counts_df = jobs.load_warehouse(spark, str(tmp_path / "absent"))
    assert sum("nothing has come" in message for message in caplog.messages) == 8
    assert collect_tuples(row_counts_df.filter("row_count > 0")) == [
        ("audit", 48),
        ("impacts", 6),
        ("motive_categories", 4),
        ("motives", 14),
        ("periods", 10),
        ("risks", 9),
        ("socioeconomic_levels", 5),
    ]


def test_documents_phase_failure_does_not_abort_refresh(
    spark, awkward, refreshed, monkeypatch
):
    monkeypatch.setattr(Refresh, "documents", lambda _: 1 / 0)
    outcomes = Refresh(spark, awkward, str(refreshed[0])).run(start="documents")
    assert [outcome[:2] for outcome in outcomes] == [
        ("documents", False),
        ("export", True),
    ]


def test_select_phases():
    assert select_phases() == list(PHASES)
    assert select_phases(only="clean") == ["clean"]
    assert select_phases(start="load", skip_documents=True) == [
        "load",
        "publish",
        "export",
    ]
    with pytest.raises(ValueError, match="no phase"):
        select_phases(start="polish")
