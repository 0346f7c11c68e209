"""Test product quantization against a brute-force reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_tuples
from vereda.llm import jobs
from vereda.llm.part_trie import PartTrie
from vereda.llm.vector_codes import (
    QuantizationConfig,
    compress,
    fit_codebooks,
    reconstruct_vector,
)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf, 0.0]]


def make_embedding_table(rows, **columns):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            **columns,
        }
    )


def assert_matches_brute_force(spark, rows, **config_kwargs):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            make_embedding_table(rows, code=pa.nulls(len(rows), pa.string()))
        )
    )
    codebooks = fit_codebooks(vectors_df, QuantizationConfig(**config_kwargs))
    expected_codebooks, encoded_rows = brute_force.product_quantize(
        rows, **config_kwargs
    )
    assert codebooks.entries.tolist() == expected_codebooks
    compressed_df = compress(vectors_df, codebooks)
    assert compressed_df.columns == [*vectors_df.columns, "error"]
    expected = [
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, code, error in encoded_rows
    ]
    assert Counter(collect_tuples(compressed_df, "vec_id", "code", "error")) == Counter(
        expected
    )


@pytest.mark.parametrize("nodes_per_step", [1, 3, 1000])
def test_trie_finds_first_nearest_centroid_for_each_distinct_subvector(nodes_per_step):
    rng = np.random.default_rng(0)
    subvectors = np.array(sorted(rng.integers(-2, 2, (400, 5)).tolist()))
    codebook = rng.integers(-2, 2, (7, 5))
    first_indices, centroid_ids, min_distances = map(
        np.concatenate, zip(*PartTrie(subvectors).nearest(codebook, nodes_per_step))
    )
    assert (
        first_indices.tolist()
        == np.unique(subvectors, axis=0, return_index=True)[1].tolist()
    )
    distances = np.square(subvectors[first_indices, None] - codebook).sum(axis=2)
    assert (centroid_ids.tolist(), min_distances.tolist()) == (
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


def test_common_prefix_distance_is_computed_once():
    class CountingInt(int):
        subtractions = 0

        def __rsub__(self, other):
            CountingInt.subtractions += 1
            return other - int(self)

    subvectors = np.array([[5] * 9 + [last] for last in range(100)])
    list(
        PartTrie(subvectors).nearest(
            np.array([[CountingInt(0)] * 10], object), nodes_per_step=8
        )
    )
    assert CountingInt.subtractions == 9 + 100


def test_codes_match_brute_force_on_edge_case_rows(spark, as_if_large, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(0)
    vectors = [
        [rng.choice([-0.5, -1e-9, 0.0, 0.25, rng.uniform(-9, 9)]) for _ in range(8)]
        for _ in range(200)
    ]
    vectors = [
        vectors[0],
        vectors[0],
        *INVALID_VECTORS,
        [],
        [0.5],
        *vectors,
        *[vectors[9]] * 100,
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(vectors), (0, vectors[30]), (None, vectors[31])],
        parts=3,
        entries=6,
        rounds=3,
    )


def test_large_components_do_not_overflow(spark):
    vectors = [
        [1e15, 0.0],
        [0.0, 1.0],
        [1e15, 1.0],
        [1e15, 2.0],
        [1e15, 3.0],
        [-1e15, 5.0],
        [0.5, 0.5],
    ]
    assert_matches_brute_force(
        spark, list(enumerate(vectors)), parts=1, entries=2, rounds=2
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0, 2.0], [3.0, -4.0]]])
def test_handles_fewer_rows_than_centroids(spark, vectors):
    assert_matches_brute_force(spark, list(enumerate(vectors)), parts=2, rounds=1)


def test_reconstruction_error_matches_error_column(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randrange(-99, 99) / 4096 for _ in range(4)])
        for vec_id in range(50)
    ]
    vectors_df = spark.createDataFrame(make_embedding_table(rows))
    codebooks = fit_codebooks(
        vectors_df, QuantizationConfig(parts=2, entries=4, rounds=1)
    )
    reconstructed_col = reconstruct_vector(
        F.when(F.col("vec_id") > 0, F.col("code")), codebooks
    )
    null_code_row, *encoded_rows = (
        compress(vectors_df, codebooks)
        .withColumn("near", reconstructed_col)
        .orderBy("vec_id")
        .collect()
    )
    assert null_code_row.near is None
    assert all(
        sum((4096 * (a - b)) ** 2 for a, b in zip(row.embedding, row.near)) == row.error
        for row in encoded_rows
    )


def test_null_labels_are_grouped_together(spark, tmp_path):
    rows = [(vec_id, [vec_id**2 / 7] * 8) for vec_id in range(30)]
    labels = [None, None, 1] * 10
    pq.write_table(
        make_embedding_table(rows, label=labels), tmp_path / "embeddings.parquet"
    )
    encoded_rows = collect_tuples(
        jobs.quantize_embeddings(spark, str(tmp_path)), "vec_id", "error", "label_error"
    )
    error_by_label = {
        label: sum(
            error for vec_id, error, _ in encoded_rows if labels[vec_id] == label
        )
        for label in labels
    }
    assert error_by_label[None] and [total for _, _, total in encoded_rows] == [
        error_by_label[label] for label in labels
    ]
