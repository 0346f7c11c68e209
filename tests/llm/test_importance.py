"""Test importance resampling against the brute-force reference implementation."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from vereda.llm import arrays, checksums
from vereda.llm.importance import (
    SamplingConfig,
    build_top_n_filter,
    fit_importance,
    rank_by_importance,
    resample,
)


def collect_importance_ranks(docs_df, target_df, config):
    return Counter(
        collect_tuples(
            rank_by_importance(
                docs_df, fit_importance(docs_df, target_df), config
            ).drop("n_words")
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.binary(min_size=1), st.sampled_from([1, 1, 64, 65, 4097, 270_000])
        ),
        max_size=5,
    )
)
def test_checksums_match_zlib(chunks):
    strings = [chunk * n_repeats for chunk, n_repeats in chunks]
    lengths = np.array(list(map(len, strings)), np.int64)
    crcs = checksums.compute_crcs(
        np.frombuffer(b"".join(strings), np.uint8), arrays.lengths_to_offsets(lengths)
    )
    assert crcs.tolist() == list(map(zlib.crc32, strings))
    combined_crcs = checksums.combine_crcs(crcs[:-1], crcs[1:], lengths[1:])
    assert combined_crcs.tolist() == [
        zlib.crc32(left + right) for left, right in zip(strings, strings[1:])
    ]


def test_ranks_match_brute_force_on_edge_cases(spark, as_if_large):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École x_y@z`{",
        "a " * 19,
        "a " * 20,
        prose(rng, 200_000),
    ]
    rows = [*enumerate(texts, -20), (None, prose(rng, 50)), (7, prose(rng, 50))]
    target_texts = [None, "", *texts[:10]]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    expected = brute_force.importance_ranks(rows, target_texts, percent=29)
    assert collect_importance_ranks(
        docs_df, documents(spark, target_texts), SamplingConfig(share=0.29)
    ) == Counter(expected)


def test_samples_exact_fraction_with_duplicates_at_cutoff(spark):
    rows = [(1, "the same words again")] * 10
    docs_df = documents(spark, [text for _, text in rows], [1] * 10)
    config = SamplingConfig(share=0.3, min_words=2)
    assert collect_importance_ranks(docs_df, documents(spark, []), config) == Counter(
        brute_force.importance_ranks(rows, [], 30, 2)
    )


@pytest.mark.parametrize("wanted", [0, 1, 17, 40])
def test_top_n_filter_handles_ties_and_extreme_values(spark, wanted):
    rng = random.Random(wanted)
    rows = [
        (rng.choice([-(2**63), -3, 0, 0, 0, 1, 2**63 - 1]), rng.getrandbits(60))
        for _ in range(40)
    ]
    df = spark.range(1).select(
        F.inline(
            F.array(*(F.struct(*(F.lit(v).cast("long") for v in r)) for r in rows))
        )
    )
    condition = build_top_n_filter(df, [F.col(name) for name in df.columns], wanted)
    assert collect_tuples(df.filter(condition)) == sorted(rows)[:wanted]


def test_resample_selects_rows_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(1)
    texts = [junk(rng, 40) for _ in range(90)] + [
        " ".join(rng.choices("abcdefg", k=40)) for _ in range(10)
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, rank=["own"] * 100))
    target_df = documents(spark, [" ".join(rng.choices("abcdefg", k=5000))])
    sampled_df = resample(
        docs_df, fit_importance(docs_df, target_df), SamplingConfig(share=0.1)
    )
    assert sampled_df.columns == docs_df.columns and collect_tuples(
        sampled_df, "rank"
    ) == [(rank,) for rank in range(1, 11)]
    assert collect_tuples(sampled_df.drop("rank")) == collect_tuples(
        docs_df.filter("doc_id >= 90").drop("rank")
    )


def test_empty_corpus(spark):
    assert not collect_importance_ranks(
        documents(spark, []), documents(spark, ["a b"]), SamplingConfig()
    )
