"""Helpers for creating, unioning and counting DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal values. Unlike ``createDataFrame``, this needs no Python worker."""
    schema = as_schema(schema)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as a leading ``tag_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def spread(df: DataFrame, array_expr: Column, column_names: Sequence[str]) -> DataFrame:
    """Evaluate an array expression once and unpack its elements into the named columns."""
    elements = {
        name: F.get("_values", index) for index, name in enumerate(column_names)
    }
    return df.withColumn("_values", array_expr).withColumns(elements).drop("_values")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as numbers parsed from text, without predicate pushdown.

    Spark pushes an ordinary filter below the projection, and then re-evaluates the expression for every
    reference to it. A generator that yields zero or one row is not pushed down.
    """
    return df.select(
        "*", F.explode(F.when(condition, F.array(F.lit(0)))).alias("_kept")
    ).drop("_kept")


def count_rows_by_frame(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Return one row per named DataFrame with its ``row_count``."""
    return union_tagged(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()},
        tag_col,
    )


def run_and_count(df: DataFrame, action: Callable[[DataFrame], None]) -> int:
    """Run an action on ``df`` and return the number of rows it consumed, without a second pass."""
    observation = Observation()
    action(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]
