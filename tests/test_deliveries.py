"""Tests for reading source CSV files. All file contents, valid or malformed, are synthetic."""

import csv
import io
import os
import random

import pytest
from tests.samples import START_TIME
from tests.support import collect_tuples, write_tables
from vereda.extract import files
from vereda.sources.tables import Tables

STOCK_HEADER = "Destination,Origin,Year,Total,Male,Female\n"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_source_files(folder, feed, *contents):
    rows = [
        (file_id, feed, f"{file_id}.csv", START_TIME, content)
        for file_id, content in enumerate(contents, 1)
    ]
    return write_tables(folder, source_files=rows)


def test_large_file_is_parsed_across_partitions(spark, tmp_path, as_if_large):
    input_dir = write_source_files(
        tmp_path, "stock", (STOCK_HEADER + "A,B,2019,1,1,1\n" * 60_000).encode()
    )
    stock_df = files.stock(files.STOCK.blocks(Tables(spark, input_dir)["source_files"]))
    partition_counts = (
        stock_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 60_000
    assert max(row["count"] for row in partition_counts) < 20_000
