"""Tests for merging new and restated source data into an existing warehouse."""

import json
from collections import Counter
from decimal import Decimal

from tests.by_hand import refresh as by_hand
from tests.samples import START_TIME
from tests.support import assert_same_rows, published, collect_tuples, write_tables
from vereda.plans.jobs import full_refresh, incremental_refresh
from vereda.reports.jobs import origin_countries
from vereda.reports.publishing import read_exports
from vereda.storage.editions import get_latest_snapshot
from vereda.warehouse.constraints import find_all_violations
from vereda.warehouse.model import Warehouse

STORED_TABLES = {
    "countries": [(1, "Mexico", "MX", 1), (2, "Cuba", "CU", 1)],
    "catalog_entries": [
        (1, "region", "Americas"),
        (2, "level", "Middle"),
        (3, "category", "Social"),
        (4, "motive", "Other", None, None, 3),
        (5, "risk", "Drowning", "Physical"),
    ],
    "global_statistics": [(7, 2018, 2, 500, None, "IOM / World Data")],
}
POPULATION_HEADER = "country,year,population,netMigration\n"


def make_source_file_row(file_id, feed, text):
    return file_id, feed, "", START_TIME, text.encode()


def make_api_response_row(response_id, api, key, body):
    return (
        response_id,
        response_id,
        api,
        key,
        "Cuba",
        1,
        200,
        json.dumps(body),
        START_TIME,
    )


def count_merge_changes(spark, input_dir, out_dir):
    """Run an incremental refresh and return the audited (table, inserts, updates) for each changed table."""
    incremental_refresh(spark, input_dir, out_dir)
    audit_rows = published(spark, f"{out_dir}/warehouse", "added_audit")
    counts = Counter((row["affected_table"], row["action_type"]) for row in audit_rows)
    return sorted(
        {
            (table, counts[table, "Insert"], counts[table, "Update"])
            for table, _ in counts
        }
    )


def test_merges_new_duplicate_and_restated_files(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    files = []
    responses = []

    def merge_files(*new_files):
        files.extend(make_source_file_row(*new_file) for new_file in new_files)
        input_dir = write_tables(
            tmp_path / "in",
            source_files=files,
            api_responses=responses,
            **STORED_TABLES,
        )
        changes = count_merge_changes(spark, input_dir, out_dir)
        exports = read_exports(spark, get_latest_snapshot(spark, f"{out_dir}/exports"))
        columns = ["year", "destination_country", "total_migrants", "world_percentage"]
        return changes, collect_tuples(exports["vw_international_comparison"], *columns)

    changes, statistics = merge_files(
        (
            10,
            "population",
            POPULATION_HEADER
            + "Cuba,2018,1,-500\nCuba,2019,1,10\nMexico,2019,1,20\nPeru,2019,1,10",
        ),
        (11, "survey", "p4_6,p4_8\n1,19\n1,19"),
        (12, "incidents", "Incident year,Cause of Death\n2019,Drowning\n2019,Cold"),
    )
    assert changes == [
        ("global_statistics", 2, 1),
        ("migrants", 1, 0),
        ("migration_risk", 1, 0),
        ("migrations", 1, 1),
        ("periods", 1, 0),
        ("risks", 1, 0),
    ]
    assert statistics == [
        (2018, "Cuba", 500, 100),
        (2019, "Cuba", 10, Decimal(25)),
        (2019, "Mexico", 20, Decimal(50)),
    ]
    assert [
        row["country"]
        for row in published(spark, f"{out_dir}/warehouse", "unmatched_figures")
    ] == ["Peru"]
    assert merge_files() == ([], statistics)

    responses.append(
        (
            1,
            1,
            "country",
            "PE",
            None,
            1,
            200,
            json.dumps([{"name": {"common": "Peru"}}]),
            START_TIME,
        )
    )
    # As in a full refresh, the first record for a statistic takes precedence.
    changes, statistics = merge_files(
        (5, "population", POPULATION_HEADER + "Cuba,2019,1,70"),
        (21, "survey", "p4_6,p4_8\n1,19\n2,19"),
        (22, "incidents", "Incident year,Cause of Death\n2020,Cold"),
    )
    assert changes == [
        ("countries", 1, 0),
        ("global_statistics", 1, 2),
        ("migrants", 1, 0),
        ("migrations", 1, 1),
        ("regions", 1, 0),
    ]
    assert statistics[1:] == [
        (2019, "Cuba", 70, Decimal("63.64")),
        (2019, "Mexico", 20, Decimal("18.18")),
        (2019, "Peru", 10, Decimal("9.09")),
    ]
    warehouse = Warehouse.open(spark, out_dir)
    assert find_all_violations(warehouse).collect() == []
    assert collect_tuples(warehouse["audit"], "audit_id") == [
        (audit_id,) for audit_id in range(1, 18)
    ]


def test_merge_matches_reference_implementation_and_is_idempotent(
    spark, small_sample, tmp_path
):
    expected = by_hand.incremental_refresh(small_sample)
    assert {row["action"] for row in expected} >= {"inserted", "restated", "untouched"}
    assert_same_rows(incremental_refresh(spark, small_sample, str(tmp_path)), expected)
    feeds = published(spark, tmp_path / "warehouse", "statistic_feeds")
    assert count_merge_changes(spark, small_sample, str(tmp_path)) == []
    assert_same_rows(published(spark, tmp_path / "warehouse", "statistic_feeds"), feeds)


def test_merge_upserts_statistics_and_inserts_regions_and_impact_links(spark, tmp_path):
    general_source = "IOM / World Data"
    out_dir = str(tmp_path / "out")
    table_overrides = {
        "catalog_entries": [
            *STORED_TABLES["catalog_entries"],
            (6, "impact", "Strain", "Social"),
        ],
        "migration_links": [
            (link_id, "impact", -link_id, 6) for link_id in range(1, 50)
        ],
        "global_statistics": [
            (1, 2018, 2, 500, None, "UNHCR"),
            *(
                (stat_id, 2019, 2, stat_id, None, general_source)
                for stat_id in (2, 3, 4)
            ),
            *(
                (stat_id, 2020, 2, stat_id, None, general_source)
                for stat_id in (5, 6, 7)
            ),
            (8, 2021, 2, 8, None, general_source),
        ],
        "statistic_feeds": [
            (2, "WORLDPOP"),
            (3, "WORLDPOP"),
            (7, "WB_API"),
            (8, "WB_API"),
            (9, "UNDESA"),
        ],
        "api_responses": [
            make_api_response_row(
                1, "demographics", "CUB", {"items": [{"year": 2018, "total": 400}]}
            ),
            make_api_response_row(
                2, "country", "FR", [{"name": {"common": "France"}, "region": "Europe"}]
            ),
        ],
        "source_files": [
            make_source_file_row(
                1,
                "population",
                POPULATION_HEADER + "Cuba,2019,1,90\nCuba,2020,1,91\nCuba,2021,1,92",
            ),
            make_source_file_row(2, "survey", "p4_6,p4_8\n1,19\n2,19"),
        ],
    }
    incremental_refresh(
        spark, write_tables(tmp_path / "in", **STORED_TABLES | table_overrides), out_dir
    )
    assert collect_tuples(origin_countries(spark, out_dir)) == [
        ("Cuba", "CU", "Americas", 400)
    ]
    warehouse = Warehouse.open(spark, out_dir)
    totals = dict(
        collect_tuples(warehouse["global_statistics"], "id", "total_migrants")
    )
    assert totals == {1: 400, 2: 2, 3: 90, 4: 4, 5: 5, 6: 91, 7: 7, 8: 8, 9: 92}
    audit_df = warehouse["audit"].filter("affected_table = 'global_statistics'")
    assert collect_tuples(audit_df, "affected_id", "action_type") == [
        (1, "Update"),
        (3, "Update"),
        (6, "Update"),
        (9, "Insert"),
    ]
    feeds = sorted(
        tuple(row.values())
        for row in published(spark, f"{out_dir}/warehouse", "statistic_feeds")
    )
    assert feeds == [
        (2, "WORLDPOP"),
        (3, "WORLDPOP"),
        (6, "WORLDPOP"),
        (7, "WB_API"),
        (8, "WB_API"),
        (9, "WORLDPOP"),
    ]
    assert collect_tuples(warehouse["regions"]) == [(1, "Americas"), (2, "Europe")]
    assert collect_tuples(warehouse["countries"])[-1] == (3, "France", "FR", 2)
    assert collect_tuples(warehouse["migration_impact"].filter("migration_id > 0")) == [
        (50, 1, 6)
    ]


def test_incremental_refresh_continues_from_full_refresh(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    inputs = {
        "catalog_entries": STORED_TABLES["catalog_entries"],
        "api_responses": [
            make_api_response_row(1, "country", "CU", [{"name": {"common": "Cuba"}}])
        ],
        "source_files": [
            make_source_file_row(
                1,
                "population",
                POPULATION_HEADER
                + "Cuba,2019,1,10\nMexico,2019,1,30\nCuba,2020,1,5\nCuba,2020,1,5",
            ),
            make_source_file_row(2, "survey", "p4_6,p4_8\n1,19"),
        ],
    }
    full_refresh(
        spark, write_tables(tmp_path / "in", **inputs), out_dir, skip_documents=True
    )
    assert count_merge_changes(spark, str(tmp_path / "in"), out_dir) == []
    new_files = [
        make_source_file_row(0, "population", POPULATION_HEADER + "Cuba,2019,1,20"),
        make_source_file_row(4, "survey", "p4_6,p4_8\n1,19"),
    ]
    inputs["source_files"] += new_files
    assert count_merge_changes(
        spark, write_tables(tmp_path / "in", **inputs), out_dir
    ) == [("global_statistics", 0, 2)]
    statistics_df = Warehouse.open(spark, out_dir)["global_statistics"]
    expected = [(2019, 20, Decimal("33.33")), (2019, 30, 50), (2020, 5, 50)]
    assert (
        collect_tuples(statistics_df, "year", "total_migrants", "world_percentage")
        == expected
    )
