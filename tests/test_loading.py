"""Tests for the outputs and edge cases of the cleaning, load and maintenance jobs."""

import json
from collections import Counter

import pytest

from tests.samples import START_TIME
from tests.support import published, read_table, collect_tuples, write_tables
from vereda.clean.jobs import clean_countries, clean_survey, cleaning_report
from vereda.load import jobs
from vereda.warehouse.schema import TABLES

TABLES_WRITTEN_BY_JOB = {
    "load_geography": ["regions", "countries"],
    "load_catalogs": [
        "periods",
        "socioeconomic_levels",
        "motive_categories",
        "motives",
        "risks",
        "impacts",
    ],
    "load_survey_migrations": ["periods", "migrants", "migrations"],
    "load_risk_links": ["migration_risk"],
    "load_impact_links": ["migration_impact"],
}


def get_audited_keys(spark, out_dir, action):
    audit_rows = published(spark, out_dir, "audit")
    assert len({row["audit_id"] for row in audit_rows}) == len(audit_rows)
    assert all(row["action_timestamp"] and row["db_user"] for row in audit_rows)
    return sorted(
        (row["affected_table"], row["affected_id"])
        for row in audit_rows
        if row["action_type"] == action
    )


def make_country_responses(*countries):
    bodies = [
        (code, json.dumps([{"name": {"common": name}, "region": region}]))
        for code, name, region in countries
    ]
    return [
        (i, i, "country", code, None, 1, 200, body, START_TIME)
        for i, (code, body) in enumerate(bodies)
    ]


@pytest.mark.parametrize("job", TABLES_WRITTEN_BY_JOB)
def test_every_loaded_row_is_audited_once(spark, awkward, tmp_path, job):
    getattr(jobs, job)(spark, awkward, str(tmp_path))
    written_keys = [
        (name, row[TABLES[name].key])
        for name in TABLES_WRITTEN_BY_JOB[job]
        for row in published(spark, tmp_path, name)
    ]
    assert {name for name, _ in written_keys} == set(
        TABLES_WRITTEN_BY_JOB[job]
    ) and len(set(written_keys)) == len(written_keys)
    assert get_audited_keys(spark, tmp_path, "Insert") == sorted(written_keys)
    assert get_audited_keys(spark, tmp_path, "Update") == sorted(
        row for row in written_keys if row[0] == "migrations"
    )


def test_only_derived_risks_are_audited(spark, awkward, tmp_path):
    risks = jobs.load_risks(spark, awkward, str(tmp_path)).collect()
    assert len(published(spark, tmp_path, "risks")) == len(risks)
    assert get_audited_keys(spark, tmp_path, "Insert") == sorted(
        ("risks", row.risk_id) for row in risks if row.derived
    )


def test_home_country_is_appended_unless_accepted_row_has_its_name_or_code(
    spark, tmp_path
):
    responses = make_country_responses(
        ("MX", "n" * 151, "Americas"),
        ("CU", "Cuba", "AMERICAS"),
        ("XC", "CUBA", "Isles"),
    )
    assert collect_tuples(
        jobs.load_geography(spark, write_tables(tmp_path, api_responses=responses))
    ) == [
        (1, "Cuba", "CU", None, None),
        (2, "Mexico", "MX", 1, "Americas"),
    ]


def test_clean_countries_applies_renames(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, api_responses=make_country_responses(("ve", " Venezuela, RB", None))
    )
    cleaned_df = clean_countries(
        spark, input_dir, renames={"Venezuela, RB": "Venezuela"}
    )
    assert collect_tuples(cleaned_df, "iso", "name", "region") == [
        ("VE", "Venezuela", "Unknown")
    ]


def test_survey_row_without_matching_motive_loads_only_migrant(spark, tmp_path):
    answers = [
        {"answer_id": answer_id, "p4_8": year, "p4_9": motive}
        for answer_id, (year, motive) in enumerate([(21, 2), (19, 1)])
    ]
    input_dir = write_tables(
        tmp_path / "in",
        survey_answers=answers,
        countries=[(1, "Mexico")],
        catalog_entries=[(7, "motive", "Job search")],
    )
    loaded_df = jobs.load_survey_migrations(
        spark, input_dir, str(tmp_path / "out"), unknown_destination=99
    )
    assert collect_tuples(
        loaded_df, "migrant_id", "migration_id", "period_id", "destination_country_id"
    ) == [
        (1, None, 8, 99),
        (2, 1, 9, 99),
    ]
    assert [
        row["migrant_id"]
        for row in published(spark, tmp_path / "out", "rejected_migrations")
    ] == [1]


def test_loads_no_survey_rows_when_home_country_is_missing(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        survey_answers=[{"answer_id": 1, "p4_8": 20}],
        countries=[(1, "Cuba")],
    )
    assert (
        collect_tuples(
            jobs.load_survey_migrations(spark, input_dir, str(tmp_path / "out"))
        )
        == []
    )
    assert published(spark, tmp_path / "out", "audit") == []


def test_risk_links_wrap_around_after_last_migration(spark, tmp_path):
    reports = [
        {
            "report_id": report_id,
            "incident_year": "2020",
            "cause": cause,
            "received_at": START_TIME,
        }
        for report_id, cause in enumerate("ab")
    ]
    input_dir = write_tables(
        tmp_path,
        incident_reports=reports,
        migrations=[(10 * i, 1, 1, 1, 1) for i in range(13)],
    )
    second_cause_df = jobs.load_risk_links(spark, input_dir).filter("cause = 'b'")
    assert [
        row[1] for row in collect_tuples(second_cause_df, "slot", "migration_id")
    ] == [100, 110, 120, 0, 10, 20, 30, 40, 50, 60]


def test_impacts_are_assigned_round_robin_by_type_or_across_all_impacts(
    spark, tmp_path
):
    impacts = [
        (impact_id, "impact", "", impact_type)
        for impact_id, impact_type in enumerate(["Social", "Economic", "Social"], 1)
    ]
    input_dir = write_tables(
        tmp_path,
        catalog_entries=impacts,
        migrations=[(i, 1, 1, 1, 1) for i in range(5)],
    )
    for all_impacts, expected_links in {
        False: [(0, 3), (1, 2)],
        True: [(0, 1), (1, 2), (2, 3)],
    }.items():
        assignments_df = jobs.load_impact_links(
            spark, input_dir, per_impact=1, all_impacts=all_impacts
        )
        assert (
            assignments_df.count() == 5
            and collect_tuples(
                assignments_df.filter("linked"), "migration_id", "impact_id"
            )
            == expected_links
        )


def test_clean_survey_can_skip_deduplication(spark, awkward):
    deduplicated = clean_survey(spark, awkward).collect()
    assert (
        len(deduplicated)
        < clean_survey(spark, awkward, merge=False).count()
        == sum(row.answers for row in deduplicated)
    )


def test_removed_rows_are_saved_unmodified(spark, awkward, tmp_path):
    for feed, _, incomplete, out_of_range, duplicates, _ in cleaning_report(
        spark, awkward, str(tmp_path)
    ).collect():
        reason_counts = Counter()
        for row in published(spark, tmp_path, f"removed_{feed}"):
            reason_counts[row["reason"]] += row["copies"]
        assert reason_counts == Counter(
            incomplete=incomplete, out_of_range=out_of_range, repeated=duplicates
        )
    source_rows = {
        source_row["line_id"]: source_row
        for source_row in read_table(awkward, "migrant_stock")
    }
    assert all(
        source_rows[row["line_id"]].items() <= row.items()
        for row in published(spark, tmp_path, "removed_stock")
    )


def test_statistics_match_by_alias_unless_alias_group_is_ambiguous(spark, tmp_path):
    def make_demographics_response(response_id, code, name, official_name):
        body = json.dumps(
            {
                "items": [
                    {"year": 2020, "coo": code, "coo_name": official_name, "total": 5}
                ]
            }
        )
        return (
            response_id,
            response_id,
            "demographics",
            code,
            name,
            1,
            200,
            body,
            START_TIME,
        )

    input_dir = write_tables(
        tmp_path,
        countries=[
            (1, "Venezuela", "VE"),
            (2, "Congo", "CG"),
            (3, "Zaire", "CD"),
            (4, "Cuba", "CU"),
        ],
        api_responses=[
            make_demographics_response(
                1, "VEN", "Venezuela", "Venezuela (Bolivarian Republic of)"
            ),
            make_demographics_response(2, "COG", "Congo", "Rep. of the Congo"),
            make_demographics_response(3, "COD", "Zaire", "Rep. of the Congo"),
            make_demographics_response(4, "CUB", "Cuba", "Cuba"),
        ],
    )
    assert collect_tuples(
        jobs.list_statistics_matched_by_alias(spark, input_dir), "iso", "country_id"
    ) == [("VEN", 1)]
    loaded_df = jobs.load_statistics(spark, input_dir, use_aliases=True)
    assert collect_tuples(loaded_df, "iso", "matched_by") == [
        ("COD", "none"),
        ("COG", "none"),
        ("CUB", "name"),
        ("VEN", "alias"),
    ]
