"""Tests for snapshots, staging tables and CSV, JSON and JDBC round trips."""

import json
from types import SimpleNamespace

import pytest

from tests.support import read_table, collect_tuples
from vereda.operators.frames import create_literal_df
from vereda.sources.csv_tables import read_csv, write_csv
from vereda.sources.database import get_default_url
from vereda.sources.documents import publish_collections
from vereda.storage.editions import get_latest_snapshot, new_edition, publish
from vereda.storage.scratch import get_shared_folder, stage


def make_fake_cluster_session(**conf):
    """Return a minimal stub of a SparkSession on a cluster, for config lookups only."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_csv_round_trip_preserves_special_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        '"a" b',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "\\",
        'a\\"',
        "\0",
        "é",
        "NA",
        "null",
    ]
    schema = "first string, number int, last string"
    df = create_literal_df(
        spark, [(text, index, text) for index, text in enumerate(texts)], schema
    )
    assert write_csv(df, str(tmp_path / "table")) == len(texts)
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "table"), schema)
    ) == collect_tuples(df)


def test_csv_columns_are_matched_by_trimmed_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("extra, total ,name\nx,5,Cuba\ny,many,Peru\n")
    df = read_csv(spark, str(tmp_path), "name string, total bigint, absent string")
    assert collect_tuples(df) == [("Cuba", 5, None), ("Peru", None, None)]


def test_missing_or_empty_csv_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(read_csv(spark, str(tmp_path / "absent"), "name string")) == []
    )
    assert collect_tuples(read_csv(spark, str(tmp_path), "name string")) == []
    (tmp_path / "part.csv").touch()
    assert collect_tuples(read_csv(spark, str(tmp_path), "name string")) == []


def test_only_committed_snapshot_becomes_latest(spark, tmp_path):
    root = str(tmp_path)

    def get_latest_row_count():
        return get_latest_snapshot(spark, root).table("numbers", "id bigint").count()

    assert get_latest_snapshot(spark, root) is None
    first_snapshot = publish(spark, root, tables={"numbers": spark.range(1)})
    with pytest.raises(ZeroDivisionError), new_edition(spark, root) as snapshot:
        snapshot.write(tables={"numbers": spark.range(2)})
        raise ZeroDivisionError
    assert get_latest_row_count() == 1
    publish(spark, root, tables={"numbers": spark.range(3)})
    assert (
        get_latest_row_count() == 3
        and first_snapshot.table("numbers", "id bigint").count() == 1
    )


def test_tables_are_staged_in_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    assert (
        get_shared_folder(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session())
    with pytest.raises(RuntimeError, match="JDBC URL"):
        get_default_url(make_fake_cluster_session())


def test_failed_table_does_not_block_other_collections(spark, tmp_path):
    tables = {"full": spark.range(2), "empty": spark.range(0)}
    snapshot, failed_tables = publish_collections(
        spark, ["missing", *tables], tables.__getitem__, str(tmp_path)
    )
    assert (snapshot.written, failed_tables) == ({"full": 2}, ["missing"])
