import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import plans_run, collect_tuples
from vereda.llm.neighbours import Shard, build_index, search


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def random_vectors(count, dimension, seed):
    """Return random vectors with varying norms and a nonzero mean, keyed by ID."""
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(count, dimension)) + 0.5) * rng.uniform(
        0.5, 2, (count, 1)
    )
    return dict(enumerate(vectors.astype(np.float32).tolist()))


def test_estimates_are_unbiased_and_within_error_bound(spark):
    index = build_index(embeddings(spark, random_vectors(1000, 48, seed=1).items()))
    shard_row = index.shards.toArrow()
    assert len(shard_row["codes"][0].as_py()) == 1000 * 256 // 8
    shard = Shard(shard_row, index.rotation)
    queries = np.linalg.qr(np.random.default_rng(2).normal(size=(48, 48)))[0]
    errors = (shard.estimates(queries) - queries @ shard.vectors.T) / shard.margins
    assert abs(errors.mean()) < 0.05
    assert errors.std() == pytest.approx(1, abs=0.15)
    assert (np.abs(errors) > 3).mean() < 0.005


@pytest.mark.parametrize("shard_numbers", [1 << 19, 1200])
def test_recall_against_brute_force_with_exact_scores(spark, shard_numbers):
    vectors = random_vectors(1500, 24, seed=3)
    df = embeddings(spark, vectors.items())
    result_df = search(
        build_index(df, shard_numbers=shard_numbers),
        df.filter("vec_id % 20 = 0"),
        10,
        skip_self=True,
    )
    expected = {
        (query_id, *pair)
        for query_id in range(0, 1500, 20)
        for pair in brute_force.nearest(vectors, query_id, 10)
    }
    rows = collect_tuples(result_df)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 1500, 20) for rank in range(1, 11)
    ]
    assert len(
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows} & expected
    ) >= 0.99 * len(expected)


def test_returns_results_for_all_queries_across_batches(spark):
    vectors = random_vectors(60, 4, seed=4)
    df = embeddings(spark, vectors.items())
    result_df = search(
        build_index(df, shard_numbers=160), df, 1, skip_self=True, block_numbers=1000
    )
    assert collect_tuples(result_df) == [
        (query_id, 1, *brute_force.nearest(vectors, query_id, 1)[0])
        for query_id in vectors
    ]


def test_search_does_not_shuffle_shards(spark, as_if_large):
    df = embeddings(spark, random_vectors(60, 4, seed=4).items())
    index = build_index(df, shard_numbers=160)
    with plans_run(spark) as plan_nodes:
        search(index, df.filter("vec_id < 3"), 2)
    shard_nodes = [
        node for node in plan_nodes if "codes#" in node or "vectors#" in node
    ]
    assert shard_nodes and not any(
        "Exchange" in node.splitlines()[0] for node in shard_nodes
    )


def test_score_floor_prunes_most_candidates_and_keeps_matches_above_it(spark):
    index = build_index(embeddings(spark, random_vectors(3000, 32, seed=5).items()))
    shard = Shard(index.shards.toArrow(), index.rotation)
    vectors = random_vectors(40, 32, seed=6)
    scores = np.array(list(vectors.values())) @ shard.vectors.T
    queries = pa.table({"vec_id": list(vectors), "embedding": list(vectors.values())})
    without_floor = queries.append_column("floor", pa.nulls(40, pa.float64()))
    with_floor = queries.append_column("floor", pa.array(scores.max(axis=1) - 1e-9))
    assert (
        shard.candidates(with_floor, 20, 3.0, False).sum()
        < shard.candidates(without_floor, 20, 3.0, False).sum() / 5
    )
    assert (
        shard.nearest(with_floor, 20, 3.0, False)["vec_id"].to_pylist()
        == scores.argmax(axis=1).tolist()
    )


def test_preserves_double_precision(spark):
    df = spark.createDataFrame(
        [(1, [1.0]), (2, [0.1]), (3, [0.1 + 1e-12])],
        "vec_id long, embedding array<double>",
    )
    result_df = search(build_index(df), df.filter("vec_id = 1"), 2, skip_self=True)
    assert collect_tuples(result_df) == [(1, 1, 3, 0.1 + 1e-12), (1, 2, 2, 0.1)]


def test_handles_shards_smaller_than_k_and_uneven_shard_counts_per_dimension(spark):
    vectors_2d = random_vectors(50, 2, seed=7)
    vectors_3d = {
        vec_id + 100: vector for vec_id, vector in random_vectors(3, 3, seed=8).items()
    }
    df = embeddings(spark, (vectors_2d | vectors_3d).items())
    result_df = search(
        build_index(df, shard_numbers=160),
        df.filter("vec_id % 100 = 0"),
        20,
        skip_self=True,
    )
    expected = [
        *brute_force.nearest(vectors_2d, 0, 20),
        *brute_force.nearest(vectors_3d, 100, 20),
    ]
    assert [row[2:] for row in collect_tuples(result_df)] == [
        tuple(pair) for pair in expected
    ]


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)])
    result_df = search(
        build_index(df, shard_numbers=600), df.filter("vec_id = 2"), 4, skip_self=True
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_handles_invalid_duplicate_and_mixed_dimension_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (11, [3.0, 0.0]),
        (11, [3.0, 0.0]),
        (11, [4.0, 0.0]),
    ]
    valid_rows += [(12, [-1.0, 0.0]), (13, [1.0, 1.0, 1.0])]
    df = with_conflicting_columns(
        embeddings(
            spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
        )
    )
    queries_df = df.filter("vec_id NOT IN (11, 12)")
    assert collect_tuples(search(build_index(df), queries_df, 20, skip_self=True)) == [
        (10, 1, 11, 3.0),
        (10, 2, 12, -1.0),
    ]
    assert collect_tuples(search(build_index(df), queries_df, 1)) == [
        (10, 1, 10, 5.0),
        (13, 1, 13, 3.0),
    ]


def test_empty_index_or_queries(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        search(build_index(empty_df), single_row_df, 3).collect()
        == search(build_index(single_row_df), empty_df, 3).collect()
        == []
    )
