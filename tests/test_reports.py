"""Tests for report sort order, dashboard filters, and publishing and exporting views."""

from decimal import Decimal

import pytest

from tests.by_hand.calls import AUDITED_PROCS, SequentialReplay
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)
from vereda.reports import jobs, sql, views
from vereda.reports.publishing import EXPORTS, read_exports
from vereda.storage.editions import get_latest_snapshot
from vereda.vocabulary import ACTIONS, STATUSES


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    statistics = [
        (2019, 1, 10),
        (2021, 1, 30),
        (2019, 2, 0),
        (2022, 2, 20),
        (2019, 3, 70),
        (2021, 4, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        countries=[
            (1, "Mexico", "MX"),
            (2, "Cuba", "CU"),
            (3, "Peru", "PE"),
            (4, "Chile", "CL"),
        ],
        global_statistics=[
            (row_id, *statistic, None, "UNHCR")
            for row_id, statistic in enumerate(statistics)
        ],
        catalog_entries=[
            (1, "category", "Economic"),
            (2, "category", "Social"),
            (3, "motive", "Work", None, None, 1),
            (4, "motive", "Debt", None, None, 1),
            (5, "motive", "Family", None, None, 2),
            (6, "risk", "Drowning"),
            (7, "risk", "Drowning,Violence"),
            (8, "risk", "Cold"),
        ],
        migrations=[
            (row_id, 1, 1 + (motive_id == 5), motive_id, 1)
            for row_id, motive_id in enumerate([3] * 1500 + [4] * 100 + [5])
        ],
        migration_links=[
            (row_id, "risk", 1, risk_id) for row_id, risk_id in enumerate([6, 6, 7, 8])
        ],
    )


def list_order_key(values, value):
    return values.index(value) if value in values else len(values)


def descending_key(value):
    return (value is None, -(value or 0))


SORT_KEYS = {
    "top_motives": lambda row: -row.total_migrations,
    "origin_countries": lambda row: descending_key(row.total_migrants),
    "migrant_risks": lambda row: -row.cases,
    "demographic_profile": lambda row: -row.total,
    "international_comparison": lambda row: (
        -row.year,
        descending_key(row.total_migrants),
    ),
    "impact_frequency": lambda row: (
        list_order_key(["Social", "Economic"], row.impact_type),
        -row.frequency,
    ),
    "yearly_trends": lambda row: (descending_key(row.year), -row.total_migrations),
    "status_distribution": lambda row: (
        row[0],
        row.year or 9999,
        list_order_key(STATUSES, row.migration_status),
    ),
    "audit_summary": lambda row: (
        row.affected_table,
        list_order_key(ACTIONS, row.action_type),
    ),
}


@pytest.mark.parametrize("job", SORT_KEYS)
def test_views_are_sorted(spark, awkward, as_if_large, job):
    keys = [SORT_KEYS[job](row) for row in getattr(jobs, job)(spark, awkward).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_motives_filter_by_destination(spark, tiny):
    assert collect_tuples(jobs.motives_to_destination(spark, tiny, "CU")) == [
        ("Social", "Family", 1)
    ]
    assert collect_tuples(jobs.motives_to_destination(spark, tiny, "mx")) == []


def test_motives_ranked_filters_by_category_sorts_ascending_and_rounds_half_even(
    spark, tiny
):
    ranked_rows = jobs.motives_ranked(
        spark, tiny, category="Economic", ascending=True
    ).collect()
    assert [(row.motive, row.label) for row in ranked_rows] == [
        ("Debt", "100 (6.2%)"),
        ("Work", "1,500 (93.8%)"),
    ]


def test_peer_evolution_filters_by_peers_and_years(spark, tiny):
    result_df = jobs.peer_evolution(spark, tiny, peers=["Chile"], years=(2020, 2024))
    assert collect_tuples(result_df) == [
        ("Chile", 2021, 5, False),
        ("Mexico", 2021, 30, True),
    ]
    assert collect_tuples(
        jobs.peer_evolution(spark, tiny, focus="nowhere", peer_count=1)
    ) == [("Peru", 2019, 70, False)]


def test_unknown_focus_country_defaults_to_latest_year(spark, tiny):
    assert collect_tuples(jobs.focus_overview(spark, tiny, "nowhere")) == [
        (2019, 2022, 4, 0, 2022, 0.0)
    ]


def test_origin_reports_apply_filters(spark, tiny):
    assert collect_tuples(
        jobs.origin_evolution(spark, tiny, chosen=["Chile"]), "position", "year"
    ) == [(1, 2021)]
    assert collect_tuples(jobs.origin_evolution(spark, tiny, chosen=[])) == []
    assert collect_tuples(jobs.origin_map(spark, tiny, minimum=20, log=False)) == [
        ("Cuba", 20, 2, 20.0),
        ("Peru", 70, 1, 70.0),
    ]


def test_empty_risk_selection_applies_no_filter(spark, tiny):
    result_df = jobs.risk_rows(spark, tiny, selected=[], mode="Single")
    assert collect_tuples(result_df, "risk", "share") == [
        ("Cold", Decimal("33.3")),
        ("Drowning", Decimal("66.7")),
    ]
    assert collect_tuples(jobs.atomic_risk_totals(spark, tiny, ["Violence"])) == [
        ("Violence", "Violence", 1, 1, 2)
    ]


def test_pair_reports_handle_years_missing_for_both_countries(spark, tiny):
    expected_gaps = [
        (2019, 10, True),
        (2020, 0, False),
        (2021, 30, True),
        (2022, -20, True),
    ]
    assert (
        collect_tuples(jobs.pair_yearly_gap(spark, tiny), "year", "gap", "reported")
        == expected_gaps
    )
    assert (
        collect_tuples(jobs.pair_headline(spark, tiny, sides=("Mexico", "Atlantis")))
        == []
    )
    for scaled, expected_cases in {
        True: [(1, 0), (3, 2)],
        False: [(1, 1), (3, 3)],
    }.items():
        profile_df = jobs.pair_risk_profile(spark, tiny, scaled=scaled).filter(
            "focus_cases > 0"
        )
        assert collect_tuples(profile_df, "focus_cases", "peer_cases") == expected_cases


def test_published_views_match_reference_sql(spark, data):
    queries_by_view = {
        "vw_top_motives": (sql.MOTIVES_TO_DESTINATION, sql.TOP_MOTIVES),
        "vw_origin_countries": (sql.ORIGINS_TO_DESTINATION, sql.ORIGIN_COUNTRIES),
        "vw_international_comparison": (
            sql.INTERNATIONAL_COMPARISON,
            sql.INTERNATIONAL_COMPARISON,
        ),
        "vw_migrant_risks": (sql.RISKS_TO_DESTINATION, sql.MIGRANT_RISKS),
        "vw_impacts_on_mexico": (sql.IMPACTS_TO_DESTINATION, sql.IMPACT_FREQUENCY),
        "vw_demographic_profile": (
            sql.DEMOGRAPHICS_TO_DESTINATION,
            sql.DEMOGRAPHIC_PROFILE,
        ),
        "vw_yearly_trends": (sql.YEARLY_TRENDS,),
        "vw_status_distribution": (sql.STATUS_DISTRIBUTION,),
    }
    audit_group_count = len(
        {
            (row["affected_table"], row["action_type"])
            for row in SequentialReplay(data, AUDITED_PROCS).audit
        }
    )
    expected = [("vw_audit_summary", False, audit_group_count, audit_group_count)]
    for name, queries in queries_by_view.items():
        row_counts = [len(run_duckdb_query(data, query)) for query in queries]
        expected.append((name, len(row_counts) == 2, row_counts[0], row_counts[-1]))
    assert collect_tuples(jobs.publish_views(spark, data)) == sorted(expected)
    for name, queries in queries_by_view.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), run_duckdb_query(data, queries[-1])
        )


def test_export_round_trip_preserves_labels(spark, awkward, tmp_path):
    jobs.export_views(spark, awkward, str(tmp_path))
    exported = read_exports(spark, get_latest_snapshot(spark, str(tmp_path)))
    assert_same_rows(
        exported["vw_impacts_on_mexico"],
        run_duckdb_query(awkward, sql.IMPACT_FREQUENCY),
    )
    assert_same_rows(
        exported["vw_international_comparison"],
        run_duckdb_query(awkward, sql.INTERNATIONAL_COMPARISON),
    )


def test_failed_view_counts_as_empty_and_does_not_block_other_exports(
    spark, tiny, tmp_path, monkeypatch
):
    failing_df = spark.range(1).selectExpr("cast(raise_error('broken view') AS string)")
    monkeypatch.setitem(views.DASHBOARD_VIEWS, "vw_migrant_risks", lambda _: failing_df)
    manifest_df = jobs.export_views(spark, tiny, str(tmp_path))
    assert collect_tuples(manifest_df, "view_name", "ok") == sorted(
        (name, name != "vw_migrant_risks") for name in EXPORTS
    )
    assert collect_tuples(jobs.headline_kpis(spark, tiny, str(tmp_path))) == [
        (1601, 3, 6, 0, 0)
    ]


def test_headline_kpis_are_zero_without_an_export(spark, tiny, tmp_path):
    assert collect_tuples(jobs.headline_kpis(spark, tiny, str(tmp_path))) == [
        (0, 0, 0, 0, 0)
    ]


def test_failed_view_retains_previous_export(spark, tiny, tmp_path, monkeypatch):
    jobs.export_views(spark, tiny, str(tmp_path))
    monkeypatch.setitem(views.DASHBOARD_VIEWS, "vw_migrant_risks", lambda _: 1 / 0)
    for _ in range(2):
        manifest_df = jobs.export_views(spark, tiny, str(tmp_path))
        assert collect_tuples(manifest_df.filter("NOT ok")) == [
            ("vw_migrant_risks", False, 3, 4)
        ]
    assert collect_tuples(jobs.headline_kpis(spark, tiny, str(tmp_path))) == [
        (1601, 3, 6, 4, 0)
    ]


def test_year_range_includes_both_bounds(spark, tiny):
    gaps = collect_tuples(
        jobs.pair_yearly_gap(spark, tiny, years=(2016, 2021)), "year", "gap", "reported"
    )
    assert gaps == [
        (year, {2019: 10, 2021: 30}.get(year, 0), year in (2019, 2021))
        for year in range(2016, 2022)
    ]
    for years, expected in {(2016, 2021): (6, 100.0), (2019, 2020): (2, None)}.items():
        headline_df = jobs.pair_headline(spark, tiny, years=years)
        assert (
            collect_tuples(headline_df, "years_compared", "last_year_focus_share")
            == [expected] * 2
        )
