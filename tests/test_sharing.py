"""Tests for the shared warehouse: cross-session views, bucketed joins and partition pruning."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.by_hand.calls import AUDITED_PROCS, SequentialReplay
from tests.support import (
    assert_same_rows,
    get_file_scans,
    read_table,
    get_shuffle_keys,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)
from vereda.reports import flows, jobs, live_views, sql, views
from vereda.storage import catalog
from vereda.storage.catalog import Layout, SharedTables
from vereda.warehouse import facts
from vereda.warehouse.model import STORED_TABLES, Warehouse
from vereda.warehouse.sharing import share

FINAL_VIEWS = views.BASE_VIEWS | views.DASHBOARD_VIEWS


@pytest.fixture(scope="module")
def changed(spark, awkward, tmp_path_factory):
    """Share the edge-case warehouse, apply its pending changes, and return its location and before/after metrics."""
    location = str(tmp_path_factory.mktemp("changed") / "it's here")
    return location, collect_tuples(
        jobs.share_live_views(spark, awkward, "changed", location)
    )


@pytest.fixture(scope="module")
def laid_out(spark, small_sample, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("laid_out"))
    shared = SharedTables(spark, "laid_out", location)
    share(Warehouse.open(spark, small_sample), shared)
    live_views.publish_live_views(shared)
    return location


def expected_view_row_counts(data_dir, audit_rows):
    query = f"""
        SELECT view_name, row_count, measure_sum FROM ({sql.EXPORT_VIEWS})
        UNION ALL SELECT 'vw_yearly_trends', count(*), sum(total_migrations) FROM ({sql.YEARLY_TRENDS})
        UNION ALL SELECT 'vw_status_distribution', count(*), sum(total) FROM ({sql.STATUS_DISTRIBUTION})"""
    audit_summary = (
        "vw_audit_summary",
        len({(row["affected_table"], row["action_type"]) for row in audit_rows}),
        len(audit_rows),
    )
    return sorted(
        [
            audit_summary,
            *(tuple(row.values()) for row in run_duckdb_query(data_dir, query)),
        ]
    )


def corrupt_other_partitions(table_path, keep_partitions):
    """Corrupt every partition not in ``keep_partitions`` so that reading it raises an error."""
    files_to_corrupt = [
        file
        for file in Path(table_path).glob("*/*.parquet")
        if file.parent.name not in keep_partitions
    ]
    assert files_to_corrupt
    for file in files_to_corrupt:
        file.write_bytes(b"not Parquet")


def test_view_metrics_match_reference_sql_before_and_after_changes(
    awkward, changed, tmp_path
):
    replay = SequentialReplay(awkward, AUDITED_PROCS)
    tables_before = {name: read_table(awkward, name) for name in STORED_TABLES}
    tables_after = tables_before | {
        name: replay.rows(name)
        for name in ("migrants", "migrations", "migration_links")
    }
    assert changed[1] == [
        *(
            ("after", *metrics)
            for metrics in expected_view_row_counts(
                write_tables(tmp_path, **tables_after), replay.audit
            )
        ),
        *(("before", *metrics) for metrics in expected_view_row_counts(awkward, [])),
    ]


@pytest.mark.parametrize("view", FINAL_VIEWS)
def test_live_view_matches_dataframe_definition(spark, changed, view):
    live_df = spark.newSession().table(f"changed.{view}")
    expected_df = FINAL_VIEWS[view](Warehouse.open(spark, changed[0]))
    assert live_df.dtypes == expected_df.dtypes
    assert collect_tuples(live_df) == collect_tuples(expected_df) != []


def test_live_views_reflect_sql_inserts_after_reattach_and_reset_on_republish(
    spark, empty, tmp_path
):
    def get_audit_totals():
        return collect_tuples(
            spark.newSession().sql("SELECT total_actions FROM growing.vw_audit_summary")
        )

    shared = SharedTables(spark, "growing", str(tmp_path))
    warehouse = Warehouse.open(spark, empty)
    share(warehouse, shared)
    live_views.publish_live_views(shared)
    assert collect_tuples(live_views.measure_views(spark, "growing")) == [
        (view, 0, 0) for view in sorted(FINAL_VIEWS)
    ]
    spark.newSession().sql("INSERT INTO growing.audit (audit_id) VALUES (1), (2)")
    assert get_audit_totals() == [(2,)]

    spark.sql("DROP DATABASE growing CASCADE")
    assert live_views.attach_warehouse(spark, str(tmp_path)) == "growing"
    assert get_audit_totals() == [(2,)]
    files_before = set(tmp_path.rglob("*.parquet"))
    share(warehouse, shared)
    assert get_audit_totals() == [] and files_before < set(tmp_path.rglob("*.parquet"))


def test_publish_does_not_overwrite_unrelated_tables(spark, tmp_path):
    first, second = (
        SharedTables(spark, "contested", str(tmp_path / subdir))
        for subdir in ("first", "second")
    )
    first.publish({"numbers": spark.range(1)}, {}, buckets=4)
    second.publish({"numbers": spark.range(2)}, {}, buckets=4)
    assert (first["numbers"].count(), spark.table("contested.numbers").count()) == (
        1,
        2,
    )
    spark.range(3).write.saveAsTable("contested.theirs")
    with pytest.raises(ValueError, match="other tables called theirs"):
        second.publish({"theirs": spark.range(0)}, {})
    assert spark.table("contested.theirs").count() == 3
    with pytest.raises(ValueError, match="letters, digits"):
        SharedTables(spark, "a`b", str(tmp_path))


def test_migrations_join_migrants_without_shuffle(
    spark, small_sample, laid_out, changed, as_if_large
):
    assert "migrant_id" in get_shuffle_keys(
        jobs.demographic_profile(spark, small_sample)
    )
    for location in (laid_out, changed[0]):
        assert "migrant_id" not in get_shuffle_keys(
            jobs.demographic_profile(spark, location)
        )
        assert "migrant_id" not in get_shuffle_keys(
            views.migrant_origins(Warehouse.open(spark, location), None)
        )
    assert "migrant_id" not in get_shuffle_keys(
        spark.table("laid_out.vw_demographic_profile")
    )
    # Only the filtered migrations are shuffled for the join with the link table.
    assert (
        get_shuffle_keys(jobs.risks_to_destination(spark, laid_out)).count(
            "migration_id"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [jobs.migration_flows, jobs.onward_moves, jobs.demographics_to_destination]
)
def test_per_migrant_reports_use_bucketing_to_avoid_shuffle(
    spark, small_sample, laid_out, settings, job
):
    # The threshold is high enough to broadcast periods and countries, but not migrants.
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    assert "migrant_id" not in get_shuffle_keys(job(spark, laid_out))
    assert_same_rows(
        job(spark, laid_out),
        run_duckdb_query(small_sample, getattr(sql, job.__name__.upper())),
    )


def test_flows_year_filter_prunes_migration_partitions(spark, small_sample, tmp_path):
    expected = collect_tuples(
        jobs.migration_flows(spark, small_sample, location=str(tmp_path)).filter(
            "year IN (2019, 2020)"
        )
    )
    period_ids = [
        row["entry_id"]
        for row in read_table(small_sample, "catalog_entries")
        if row["year"] in (2019, 2020)
    ]
    corrupt_other_partitions(
        next(tmp_path.rglob("migrations.parquet")),
        [f"period_id={period_id}" for period_id in period_ids],
    )
    assert (
        collect_tuples(flows.flows(Warehouse.open(spark, str(tmp_path)), (2019, 2020)))
        == expected
        != []
    )


@pytest.mark.parametrize("job", [jobs.peer_evolution, jobs.origin_evolution])
def test_evolution_reports_prune_partitions_by_year(spark, small_sample, laid_out, job):
    with get_file_scans(spark) as scans:
        assert collect_tuples(
            job(spark, laid_out, years=(2019, 2020))
        ) == collect_tuples(job(spark, small_sample, years=(2019, 2020)))
    assert any(
        re.search(r"PartitionFilters: .* >= 2019.* <= 2020", scan) for scan in scans
    )


def test_layout_drops_skewed_bucket_key_and_high_cardinality_partition_column(
    spark, monkeypatch
):
    monkeypatch.setattr(catalog, "ROWS_PER_BUCKET", 100)
    df = spark.range(6400).select(
        "id", F.expr("IF(id % 3 = 0, 0, id) AS hot"), F.expr("id % 10 AS few")
    )
    assert Layout("id", "few").suited_to(df, buckets=64) == Layout("id", "few")
    assert Layout("hot", "id").suited_to(df, buckets=64) == Layout()


@pytest.mark.parametrize("rows", [0, 1_500_000, 15_000_000, 90_000_000, 60_000_000_000])
def test_bucket_count_scales_with_row_count(rows):
    assert rows / catalog.compute_bucket_count(rows) <= 1_000_000


def test_bucket_count_does_not_exceed_spark_limit(spark):
    assert catalog.compute_bucket_count(10**13) <= int(
        spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )


def test_flows_are_unchanged_with_more_buckets(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(
        catalog, "ROWS_PER_BUCKET", len(read_table(awkward, "migrations")) // 5
    )
    flows_df = jobs.migration_flows(spark, awkward, location=str(tmp_path))
    assert SharedTables.at(spark, str(tmp_path)).buckets() > 4
    assert_same_rows(flows_df, run_duckdb_query(awkward, sql.MIGRATION_FLOWS))


def test_read_facts_prunes_partitions_by_year(spark, small_sample, awkward, tmp_path):
    facts.publish_facts(Warehouse.open(spark, awkward), str(tmp_path))
    facts_df = facts.publish_facts(Warehouse.open(spark, small_sample), str(tmp_path))
    expected = collect_tuples(facts_df.filter("year IN (2019, 2020)"))
    corrupt_other_partitions(
        tmp_path / "000002" / f"{facts.TABLE}.parquet", ["year=2019", "year=2020"]
    )
    assert (
        collect_tuples(facts.read_facts(spark, str(tmp_path), (2019, 2020)))
        == expected
        != []
    )


def test_publish_facts_rejects_join_fan_out_from_duplicate_keys(
    spark, awkward, tmp_path
):
    warehouse = Warehouse.open(spark, awkward)
    with pytest.raises(RuntimeError, match="repeats one of its keys"):
        facts.publish_facts(
            warehouse.adding(migrants=warehouse["migrants"]), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        facts.read_facts(spark, str(tmp_path))
