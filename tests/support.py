"""Test helpers for writing small tables, inspecting query plans and comparing results."""

import re
import time
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vereda.sources.tables import SCHEMAS
from vereda.storage.editions import get_latest_snapshot

# The audit table is optional and is not included in the sample data.
INPUT_TABLES = [name for name in SCHEMAS if name != "audit"]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,3)": pa.decimal128(9, 3),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with an input table's schema from dicts or tuples, filling omitted columns with nulls."""
    columns = [column.split() for column in re.split(r",\s+", SCHEMAS[table_name])]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_tables(folder, **tables):
    """Write every input table as Parquet, empty unless rows are provided, and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(folder, f"{table_name}.parquet"),
        )
    return str(folder)


def read_table(folder, table_name):
    return pq.read_table(
        Path(str(folder).removeprefix("file:"), f"{table_name}.parquet")
    ).to_pylist()


def published(spark, root, table_name):
    """Return the rows of a Parquet table in the latest snapshot under ``root``."""
    return read_table(get_latest_snapshot(spark, str(root)).folder, table_name)


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


@contextmanager
def plans_run(spark, kind=r"\w.*?"):
    """Capture the physical plan nodes executed in the block whose operator matches the regex ``kind``.

    Yields a list that is populated with the node descriptions when the block exits.
    """
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    start_ms, matched_nodes = time.time() * 1000, []
    yield matched_nodes
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while executions.hasNext() and (
        execution := executions.next()
    ).submissionTime() >= int(start_ms):
        tree, *nodes = re.split(
            r"\n\n+(?=\(\d+\) )", execution.physicalPlanDescription()
        )
        executed_ids = re.findall(
            rf"{kind} +\((\d+)\)", tree.partition("== Initial Plan ==")[0]
        )
        matched_nodes += [
            node for node in nodes if re.match(r"\((\d+)\)", node)[1] in executed_ids
        ]


def get_file_scans(spark):
    return plans_run(spark, r"Scan parquet \S*")


def get_shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"Exchange hashpartitioning\((.*)\)", plan))


def run_duckdb_query(folder, query):
    """Run a DuckDB query over the input tables and return the rows as dicts."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{folder}/{table_name}.parquet')"
        )
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return str(value.normalize()) if isinstance(value, Decimal) else value


def _sort_key(row):
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts equals the expected dicts, ignoring order and floating-point error."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    columns = list(actual[0])
    sorted_rows = [
        sorted(
            ([_normalize_value(row[name]) for name in columns] for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-7)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert dict(zip(columns, actual_row)) == dict(zip(columns, approx_row))
