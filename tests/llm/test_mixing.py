import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from vereda.llm import mixing

SOURCES_SCHEMA = "source string, source_size long, weight double"


def make_rates_df(spark, rates):
    return spark.createDataFrame(rates.items(), "source string, rate double")


def test_word_count_handles_edge_cases_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "no\xa0break", "word " * 500_000]
    sizes = collect_by_doc_id(
        documents(spark, texts).withColumn("size", mixing.word_count()), "size"
    )
    assert sizes == {
        doc_id: len(brute_force.words(text)) for doc_id, text in enumerate(texts)
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources_df = spark.createDataFrame(
        [(name,) for name in [None, "😀", "￿", "a", "Z", ""]], "source string"
    )
    weights = dict(mixing.assign_cyclic_weights(sources_df, (3, 1, 2)).collect())
    assert weights == {"": 3, "Z": 1, "a": 2, "￿": 3, "😀": 1, None: 2}


@pytest.mark.parametrize("ratio", [0.5, 1.5, 3])
def test_excess_from_capped_targets_is_redistributed_until_none_exceeds_cap(
    spark, ratio
):
    rng = random.Random(1)
    sizes = {None: 700, "empty": 0} | {f"s{power}": 2**power for power in range(12)}
    weights = {source: rng.choice([1.0, 2.0, 3.0]) for source in sizes}
    sources_df = spark.createDataFrame(
        [(source, sizes[source], weights[source]) for source in sizes], SOURCES_SCHEMA
    )
    rates = mixing.compute_repetition_rates(sources_df, total_ratio=ratio).collect()
    assert {row.source: row.target for row in rates} == pytest.approx(
        brute_force.compute_target_sizes(sizes, weights, ratio)
    )
    assert all(
        row.rate <= 2 and row.rate * row.source_size == pytest.approx(row.target)
        for row in rates
    )


def test_source_without_positive_weight_gets_zero_rate(spark):
    weights = {"a": 1.0, "b": 0.0, "c": -1.0, "d": None, "e": float("nan")}
    sources_df = spark.createDataFrame(
        [(source, 10, weight) for source, weight in weights.items()], SOURCES_SCHEMA
    )
    assert collect_tuples(
        mixing.compute_repetition_rates(sources_df), "source", "rate"
    ) == list(zip("abcde", [2, 0, 0, 0, 0]))


def test_copy_count_is_floor_of_rate_plus_seeded_random_draw(spark):
    rates = {"thinned": 0.25, "whole": 2.0, None: 1.6, "gone": 0.0}
    sources = [*rates, "unlisted"] * 4000
    docs = documents(spark, [""] * len(sources), source=sources)
    mixed_rows = collect_tuples(
        mixing.repeat_documents(docs, make_rates_df(spark, rates)),
        "source",
        "doc_id",
        "copy",
    )
    for source, rate in (rates | {"unlisted": 0}).items():
        copy_counts = Counter(
            doc_id for row_source, doc_id, _ in mixed_rows if row_source == source
        )
        assert set(copy_counts.values()) <= {int(rate), int(rate) + (rate % 1 > 0)}
        assert copy_counts.total() / 4000 == pytest.approx(rate, abs=0.03)
    assert len(set(mixed_rows)) == len(mixed_rows)
    same_seed_df, reseeded_df = (
        mixing.repeat_documents(docs.repartition(5), make_rates_df(spark, rates), seed)
        for seed in (0, 1)
    )
    assert (
        collect_tuples(same_seed_df, "source", "doc_id", "copy")
        == mixed_rows
        != collect_tuples(reseeded_df, "source", "doc_id", "copy")
    )


def test_preserves_columns_for_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [None, "", ""], [None, 1, 1], source=["a"] * 3, copy=["old"] * 3
        )
    )
    mixed_df = mixing.repeat_documents(docs, make_rates_df(spark, {"a": 2.0}))
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.select("doc_id", "copy", "rate").collect()) == {
        (doc_id, copy, "own rate"): row_count
        for doc_id, row_count in [(None, 1), (1, 2)]
        for copy in (0, 1)
    }


def test_empty_input(spark):
    docs = documents(spark, [], source=pa.array([], pa.string()))
    rates_df = mixing.compute_repetition_rates(
        mixing.assign_cyclic_weights(
            mixing.compute_source_sizes(docs, mixing.word_count()), [1]
        )
    )
    assert rates_df.collect() == mixing.repeat_documents(docs, rates_df).collect() == []
