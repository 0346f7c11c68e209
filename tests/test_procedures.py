"""Tests for the generic CRUD procedures on warehouse tables."""

import pytest

from tests.support import collect_tuples, write_tables
from vereda.changes.procedures import delete_rows, insert_rows, read_rows, update_rows
from vereda.operators.frames import create_literal_df
from vereda.warehouse.constraints import find_all_violations
from vereda.warehouse.model import CATALOG_TABLES, Warehouse
from vereda.warehouse.schema import AUDITED_TABLES, TABLES


@pytest.fixture
def warehouse(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        catalog_entries=[
            (1, "region", "Americas"),
            (2, "region", "Isles"),
            (3, "period", None, None, 2020),
            (4, "motive", "Work"),
        ],
        countries=[(1, "Mexico", "MX", 1), (2, "Cuba", "CU", 1), (3, "Peru", "PE")],
        migrants=[(1, 30, "Male", 1)],
        global_statistics=[(1, 2020, 2, 5)],
    )
    return Warehouse.stored(spark, input_dir)


def batch(spark, schema, *rows):
    return create_literal_df(
        spark,
        [(call_id, *row) for call_id, row in enumerate(rows)],
        f"call_id bigint, {schema}",
    )


def outcomes(result):
    return [
        outcome for _, outcome in collect_tuples(result.verdicts, "call_id", "outcome")
    ]


def test_insert_skips_duplicates_and_rejects_invalid_rows(spark, warehouse):
    names = [("AMERICAS",), ("Steppe",), ("steppe",), (None,), ("x" * 101,), ("Rim",)]
    result = insert_rows(warehouse, "regions", batch(spark, "name string", *names))
    assert outcomes(result) == [
        "duplicate",
        "inserted",
        "duplicate",
        "bad_name",
        "bad_name",
        "inserted",
    ]
    assert collect_tuples(result.warehouse["regions"])[2:] == [
        (3, "Steppe"),
        (4, "Rim"),
    ]
    assert find_all_violations(result.warehouse, ["regions", "audit"]).isEmpty()


def test_insert_uses_defaults_for_omitted_columns(spark, warehouse):
    statistics_result = insert_rows(
        warehouse,
        "global_statistics",
        batch(spark, "year int, country_id bigint", (2021, 1)),
    )
    assert collect_tuples(statistics_result.warehouse["global_statistics"])[1] == (
        2,
        2021,
        1,
        0,
        None,
        None,
    )
    schema = "migrant_id bigint, destination_country_id bigint, motive_id bigint"
    assert outcomes(
        insert_rows(warehouse, "migrations", batch(spark, schema, (1, 1, 4)))
    ) == ["bad_period_id"]
    migrations_result = insert_rows(
        warehouse,
        "migrations",
        batch(spark, f"{schema}, period_id bigint", (1, 1, 4, 3)),
    )
    assert collect_tuples(migrations_result.warehouse["migrations"]) == [
        (1, 1, 1, 4, 3, "In transit")
    ]


def test_unique_name_can_be_reused_after_rename(spark, warehouse):
    renames = [
        (2, "PERU"),
        (3, "Andes"),
        (2, "Peru"),
        (9, "Nowhere"),
        (1, None),
        (2, "peru"),
    ]
    result = update_rows(
        warehouse, "countries", batch(spark, "country_id bigint, name string", *renames)
    )
    assert outcomes(result) == [
        "duplicate",
        "updated",
        "updated",
        "not_found",
        "bad_name",
        "updated",
    ]
    assert collect_tuples(result.warehouse["countries"], "country_id", "name") == [
        (1, "Mexico"),
        (2, "peru"),
        (3, "Andes"),
    ]


def test_rejects_partial_update_of_composite_key(spark, warehouse):
    with pytest.raises(ValueError, match="unique keys"):
        update_rows(
            warehouse,
            "migrations",
            batch(spark, "migration_id bigint, period_id bigint", (1, 3)),
        )


def test_delete_rejects_rows_referenced_by_foreign_key(spark, warehouse):
    result = delete_rows(
        warehouse,
        "countries",
        batch(spark, "country_id bigint", (1,), (2,), (3,), (3,), (None,)),
    )
    assert outcomes(result) == [
        "referenced",
        "referenced",
        "deleted",
        "not_found",
        "not_found",
    ]


def test_chained_procedures_share_audit_log(spark, warehouse):
    warehouse = delete_rows(
        warehouse, "global_statistics", batch(spark, "id bigint", (1,))
    ).warehouse
    warehouse = delete_rows(
        warehouse, "countries", batch(spark, "country_id bigint", (2,))
    ).warehouse
    assert collect_tuples(
        warehouse["audit"], "audit_id", "affected_table", "affected_id", "action_type"
    ) == [
        (1, "global_statistics", 1, "Delete"),
        (2, "countries", 2, "Delete"),
    ]


def test_reads_rows_by_any_column(spark, warehouse):
    years_df = create_literal_df(spark, [(2020,), (2020,), (1999,)], "year int")
    assert collect_tuples(read_rows(warehouse, "periods", years_df)) == [(3, 2020)]


def test_insert_deduplicates_calls_and_casts_to_table_schema(spark, warehouse):
    calls_df = batch(spark, "year bigint", (2030,))
    periods_df = insert_rows(warehouse, "periods", calls_df.union(calls_df)).warehouse[
        "periods"
    ]
    assert collect_tuples(periods_df) == [(3, 2020), (4, 2030)]
    assert periods_df.dtypes == warehouse["periods"].dtypes


@pytest.mark.parametrize(
    ("schema", "rows", "complaint"),
    [
        ("call_id int, region_id int, nmae string", [(1, 1, "Typo")], "takes no nmae"),
        ("call_id int, name string", [(1, "Keyless")], "lacks region_id"),
        (
            "call_id int, region_id int, name string",
            [(1, 1, "This"), (1, 2, "That")],
            "call_id of its own",
        ),
        (
            "call_id int, region_id int, name string",
            [(None, 1, "Unordered")],
            "call_id of its own",
        ),
    ],
)
def test_malformed_batch_raises_value_error(spark, warehouse, schema, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        update_rows(warehouse, "regions", create_literal_df(spark, rows, schema))


@pytest.mark.parametrize("name", AUDITED_TABLES)
def test_insert_then_delete_restores_each_audited_table(spark, tmp_path, name):
    catalog = [
        (entry_id, kind, "Stored", "Social", 2019)
        for entry_id, kind in enumerate(CATALOG_TABLES, 1)
    ]
    seed_rows = {
        "countries": [(1, "Mexico")],
        "migrants": [(1, 30, "Male")],
        "migrations": [(1, 9, 9, 9, 9)],
    }
    initial_warehouse = Warehouse.stored(
        spark, write_tables(tmp_path, catalog_entries=catalog, **seed_rows)
    )
    required_fields = [field for field in TABLES[name].fields if field.required]

    def get_valid_value(field):
        if field.parent:
            return initial_warehouse.keys(field.parent).first()[0]
        return (*field.values, "New")[0] if field.type == "string" else 2020

    schema = ", ".join(f"{field.name} {field.type}" for field in required_fields)
    insert_result = insert_rows(
        initial_warehouse,
        name,
        batch(spark, schema, map(get_valid_value, required_fields)),
    )
    primary_key = TABLES[name].key
    delete_result = delete_rows(
        insert_result.warehouse,
        name,
        insert_result.verdicts.select("call_id", primary_key),
    )
    assert outcomes(insert_result) + outcomes(delete_result) == ["inserted", "deleted"]
    assert collect_tuples(delete_result.warehouse[name]) == collect_tuples(
        initial_warehouse[name]
    )
