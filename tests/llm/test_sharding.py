import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from vereda.llm.sharding import assign_shards, write_shards


def make_skewed_texts(count):
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *("é" * int(rng.paretovariate(1.1) * 10) for _ in range(count)),
    ]


@pytest.mark.parametrize("limit", [100, 5000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    docs_df = documents(spark, [*make_skewed_texts(600), "long " * 10_000])
    hashed_rows = docs_df.select(
        "doc_id", F.shiftrightunsigned(F.xxhash64("doc_id"), 2), "text"
    ).collect()
    sized_rows = [
        (doc_id, hash_bits, 8 + len((text or "").encode()))
        for doc_id, hash_bits, text in hashed_rows
    ]
    expected = brute_force.shards(sized_rows, limit)
    actual = collect_by_doc_id(assign_shards(docs_df, limit), "shard", "depth")
    assert actual == {
        doc_id: (shard, shard.bit_length() - 1) for doc_id, shard in expected.items()
    }


def test_shard_at_size_limit_is_not_split(spark):
    docs_df = documents(spark, ["ab"] * 10)
    assert set(collect_by_doc_id(assign_shards(docs_df, 100), "shard").values()) == {1}
    assert set(collect_by_doc_id(assign_shards(docs_df, 99), "shard").values()) == {
        2,
        3,
    }


def test_only_skewed_keys_are_spread_across_shards(spark):
    ids = [7] * 300 + [None] * 300 + [8] * 3 + list(range(100, 400))
    sharded_df = assign_shards(documents(spark, ["ab"] * len(ids), ids), 500)
    assert sharded_df.count() == len(ids)
    assert (
        max(total for _, total in sharded_df.groupBy("shard").sum("n_bytes").collect())
        <= 500
    )
    assert sharded_df.filter("doc_id = 8").select("shard").distinct().count() == 1


def test_writes_one_file_of_complete_rows_per_shard_without_python_udfs(
    spark, tmp_path, as_if_large
):
    texts = [*make_skewed_texts(200), "very long " * 500_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, shard=["old"] * len(texts))
    )
    sharded_df = assign_shards(docs_df, 4000)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_tuples(written_df, "doc_id", "text", "address") == collect_tuples(
        docs_df, "doc_id", "text", "address"
    )
    partition_dirs = [
        path.parent.name for path in (tmp_path / "shards").glob("*/*.parquet")
    ]
    assert sorted(partition_dirs) == sorted(
        {f"shard={shard}" for shard in collect_by_doc_id(written_df, "shard").values()}
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_task_count_scales_with_shard_count(spark, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    sharded_df = assign_shards(documents(spark, ["ab"] * 3000), 400)
    shards_per_task = collect_tuples(
        sharded_df.groupBy(F.spark_partition_id()).agg(
            F.count_distinct("shard").alias("n")
        ),
        "n",
    )
    assert len(shards_per_task) > 40 and max(shards_per_task) <= (8,)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, [])), str(tmp_path / "shards")
        ).collect()
        == []
    )
