"""Tests for the generic operators, with thresholds lowered so small inputs exercise the large-input code paths."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.by_hand.graphs import components, edit_distance, stationary_distribution
from tests.support import collect_tuples
from vereda.operators import bloom
from vereda.operators.components import connected_components
from vereda.operators.dedup import flag_first, keep_first, keep_last
from vereda.operators.first_come import resolve_key_conflicts
from vereda.operators.frames import create_literal_df, filter_without_pushdown
from vereda.operators.joins import lookup_join
from vereda.operators.near_matches import fuzzy_join
from vereda.operators.numbering import assign_ids, number_rows, number_rows_by_key
from vereda.operators.page_rank import page_rank


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(-500, 500, 1, 7).select((F.col("id") * 2**50).alias("key"))
    numbered_df, count = number_rows(df, [F.desc("key")], "position", start=10)
    assert count == 1000 and len(numbered_df.inputFiles()) == 8
    assert collect_tuples(numbered_df, "position", "key") == [
        (10 + i, (499 - i) * 2**50) for i in range(1000)
    ]


def test_assigns_ids_only_to_rows_matching_condition(spark, as_if_large):
    ids_df = assign_ids(
        spark.range(7), ["id"], "new", after=40, only=F.col("id") % 3 != 0
    )
    assert [new_id for _, new_id in collect_tuples(ids_df)] == [
        None,
        41,
        42,
        None,
        43,
        44,
        None,
    ]


def test_ranks_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(900).withColumn(
        "key", F.greatest(F.floor(F.col("id") / 100), F.lit(6))
    )
    ranked_df = number_rows_by_key(df, ["key"], ["id"], "position", size=F.count("*"))
    expected = [(i + 1, 700) if i < 700 else (i % 100 + 1, 100) for i in range(900)]
    assert [
        row[1:] for row in collect_tuples(ranked_df, "id", "position", "size")
    ] == expected


def test_deduplication_preserves_nulls_in_retained_row(spark):
    df = create_literal_df(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y"), (None, 4, None)],
        "key string, id int, value string",
    )
    assert collect_tuples(keep_first(df, ["key"], "id", copies=F.count("*"))) == [
        ("a", 1, None, 2),
        (None, 3, "y", 2),
    ]
    assert collect_tuples(keep_last(df, ["key"], "id")) == [
        ("a", 2, "x"),
        (None, 4, None),
    ]
    assert collect_tuples(flag_first(df, ["key"], "id", "first"), "id", "first") == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_lookup_join_does_not_match_null_keys(spark):
    lookup_df = create_literal_df(
        spark, [(None, "null"), (0, "zero")], "key int, label string"
    )
    assert collect_tuples(lookup_join(lookup_df.select("key"), lookup_df, "key")) == [
        (0, "zero"),
        (None, None),
    ]


def test_lookup_join_against_aggregate_uses_skew_join(spark, as_if_large, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1)
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("key").count(), "key")
    )


def test_filter_without_pushdown_evaluates_derived_column_once(spark):
    df = spark.range(10).select(F.sqrt("id").alias("root"))
    filtered_df = filter_without_pushdown(
        df, (F.col("root") > 1) & (F.col("root") <= 2)
    )
    assert (
        filtered_df.count() == 3 and get_executed_plan(filtered_df).count("SQRT") == 1
    )


def make_claim_chain(length):
    """Return a chain of key pairs in which each pair shares one key with the previous pair."""
    return [(f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(length)]


@pytest.mark.parametrize("per_task", [40, 10_000])
def test_resolves_chained_and_random_key_conflicts(spark, per_task):
    choice = random.Random(0).choice
    key_pool = [*map(str, range(60)), None]
    candidates = list(
        enumerate(
            [
                *make_claim_chain(101),
                (None, None),
                *((choice(key_pool), choice(key_pool)) for _ in range(300)),
                (None, None),
            ]
        )
    )
    accepted = []
    for row_id, keys in candidates:
        if not any(
            key is not None and key == used_key
            for _, used_keys in accepted
            for key, used_key in zip(keys, used_keys)
        ):
            accepted.append((row_id, keys))
    df = create_literal_df(
        spark,
        [(row_id, *keys) for row_id, keys in candidates],
        "turn bigint, a string, b string",
    )
    assert collect_tuples(
        resolve_key_conflicts(
            df.withColumnRenamed("turn", "id"), "id", ["a", "b"], per_task
        )
    ) == [(row_id,) for row_id, _ in accepted]


def test_resolves_long_chain_of_key_conflicts(spark):
    chain_df = spark.range(200_001).selectExpr(
        "id", "string(id DIV 2) AS a", "string((id + 1) DIV 2) AS b"
    )
    accepted_df = resolve_key_conflicts(chain_df, "id", ["a", "b"], per_task=70_001)
    assert tuple(accepted_df.agg(F.count("*"), F.max(F.col("id") % 2)).first()) == (
        100_001,
        0,
    )


def test_connected_components_on_path_star_and_random_edges(spark):
    randrange = random.Random(0).randrange
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, 1001 + leaf) for leaf in range(50)
    ]
    edges += [(randrange(2000, 2100), randrange(2100, 2200)) for _ in range(80)]
    components_df = connected_components(
        create_literal_df(spark, [*edges, (5, 5), (7, None)], "a bigint, b bigint")
    )
    groups = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(
        map(sorted, components(edges))
    )


@pytest.mark.parametrize("hot_degree", [5, 10_000])
def test_page_rank_with_cycles_dangling_nodes_and_hub(spark, hot_degree):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 3, 1),
        (6, 7, 10**14),
        (6, 1, 1),
        (8, 8, 2),
        (8, 3, 1),
    ]
    edges += [(0, leaf, leaf) for leaf in range(10, 40)] + [
        (leaf, 1, 1) for leaf in range(10, 300, 2)
    ]
    scores_df = page_rank(
        create_literal_df(spark, edges, "a int, b int, weight bigint"),
        hot_degree=hot_degree,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        stationary_distribution(edges), rel=1e-3
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    alphabet = "aé\N{EARTH GLOBE AMERICAS}"
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product(alphabet, repeat=length)
    ]
    texts = words[:4] + random.Random(0).sample(words, 150)
    targets = words[:4] + random.Random(1).sample(words, 150)
    left_df = create_literal_df(spark, zip(texts), "text string")
    right_df = create_literal_df(spark, zip(targets), "target string")
    expected = {
        (*pair, distance)
        for pair in product(texts, targets)
        if (distance := edit_distance(*pair)) <= limit
    }
    assert (
        set(collect_tuples(fuzzy_join(left_df, "text", right_df, "target", limit)))
        == expected
    )


@pytest.mark.parametrize(
    ("blocks", "most_in_vain"), [(bloom.MAX_BLOCKS, 0.005), (100, 0.3), (10, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, blocks, most_in_vain
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    df = spark.range(200_000).selectExpr("id", "string(id) AS label", "id % 7 AS day")
    key_dfs = df.filter("id % 20 = 0").select("id"), df.filter("id % 100 = 1").select(
        "label", "day"
    )
    filtered_df = bloom.apply_bloom_filter(df, *key_dfs, df.select("day").limit(0))
    assert filtered_df.columns == df.columns
    is_match = F.expr("id % 20 = 0 OR id % 100 = 1")
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_match), F.count_if(~is_match)
    ).first()
    assert true_positives == 12_000 and false_positives <= most_in_vain * 188_000
