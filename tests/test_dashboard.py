"""Tests for building the dashboard pages from exported CSV files."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)
from vereda.reports import jobs, sql
from vereda.reports.dashboard import EXPORT_REPORT_SCHEMA
from vereda.storage.editions import get_latest_snapshot

PAGE_JOBS = [
    "motives_ranked",
    "country_year_ranking",
    "origins_ranked",
    "risk_rows",
    "pair_headline",
    "pair_evolution",
]

# Synthetic exports with padded and reordered headers.
EXPORT_CSVS = {
    "vw_top_motives": " total_migrations ,motive,category\n3,Work,Economic\n3,,Social\n3,Family,Social\n1,Work,Social",
    "vw_origin_countries": "origin_country,total_migrants\nCuba,6\nCuba,6\nPeru,8\nChile,",
    "vw_international_comparison": "destination_country,year,total_migrants\n"
    + "Mexico,2019,10\nMexico,2019,30\nCuba,2019,90\nCuba,2021,70",
    "vw_migrant_risks": 'risk,cases\nViolence,3\n"Drowning,Violence",1',
    "vw_impacts_on_mexico": "impact_type,impact,frequency\n",
}


def build_dashboard_pages(spark, tmp_path, exports=EXPORT_CSVS, **filters):
    (tmp_path / "exports").mkdir()
    for name, text in exports.items():
        (tmp_path / "exports" / f"{name}.csv").write_text(text)
    summary_df = jobs.dashboard_from_exports(
        spark, "no warehouse", f"{tmp_path}/exports", f"{tmp_path}/out", **filters
    )
    return collect_tuples(summary_df), get_latest_snapshot(spark, f"{tmp_path}/out")


def test_page_jobs_on_exports_match_warehouse_queries(
    spark, awkward, tmp_path, as_if_large
):
    jobs.export_views(spark, awkward, str(tmp_path))
    for name in PAGE_JOBS:
        actual_df = getattr(jobs, name)(
            spark, "no warehouse", exports_dir=str(tmp_path)
        )
        assert_same_rows(
            actual_df, run_duckdb_query(awkward, getattr(sql, name.upper()))
        )


def test_page_summaries_match_warehouse_queries(spark, sample):
    queries = {
        "world": f"SELECT NULL, cumulative_total, default_share, countries FROM ({sql.FOCUS_OVERVIEW})",
        "risks": f"SELECT top_risk, total_cases, combined_share, 7 FROM ({sql.RISK_HIGHLIGHTS})",
        "pair": f"""SELECT larger, focus_total, focus_share, years_compared FROM ({sql.PAIR_HEADLINE})
            WHERE combine = 'sum'""",
    }
    summaries = {
        row.pop("page"): list(row.values())
        for row in collect_dicts(jobs.dashboard_from_exports(spark, sample))
    }
    assert len(summaries) == 5
    for page, query in queries.items():
        assert summaries[page] == pytest.approx(
            list(run_duckdb_query(sample, query)[0].values())
        )


def test_returns_one_summary_per_page(spark, tmp_path):
    assert build_dashboard_pages(spark, tmp_path)[0] == [
        ("motives", "Family", 10, 30.0, 2),
        ("origins", "Peru", 20, 40.0, 3),
        ("pair", "peer", 40, 20.0, 3),
        ("risks", "Violence", 4, 25.0, 7),
        ("world", None, 30, 25.0, 2),
    ]


def test_filters_apply_to_summaries_and_tables(spark, tmp_path):
    filters = {
        "category": "Economic",
        "chosen": ["Cuba", "Chile"],
        "minimum": 1,
        "selected": ["Drowning"],
    }
    summaries, snapshot = build_dashboard_pages(
        spark, tmp_path, years=(2016, 2019), **filters
    )
    assert summaries[:2] == [
        ("motives", "Work", 3, 100.0, 1),
        ("origins", "Cuba", 12, 50.0, 1),
    ]
    assert collect_tuples(snapshot.csv("pair_gap", "year int, gap int")) == [
        (2016, 0),
        (2017, 0),
        (2018, 0),
        (2019, -60),
    ]
    assert collect_tuples(snapshot.csv("risks_atoms", "risk string, cases int")) == [
        ("Drowning", 1)
    ]


def test_skips_missing_empty_and_unreadable_exports(spark, tmp_path):
    exports = {
        "vw_top_motives": EXPORT_CSVS["vw_top_motives"],
        "vw_origin_countries": "<html>\n</html>",
    }
    exports |= {"vw_migrant_risks": "risk,cases\n", "vw_impacts_on_mexico": ""}
    summaries, snapshot = build_dashboard_pages(spark, tmp_path, exports)
    assert [summary[0] for summary in summaries] == ["motives"]
    assert dict(snapshot.csv("export_report", EXPORT_REPORT_SCHEMA).collect()) == {
        "vw_top_motives": "ok",
        "vw_origin_countries": "unreadable",
        "vw_international_comparison": "absent",
        "vw_migrant_risks": "empty",
        "vw_impacts_on_mexico": "empty",
        "vw_demographic_profile": "absent",
    }
