import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    junk,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
    with_copies,
)
from vereda.llm.quality_classifier import (
    AttentionOutput,
    AttentionModel,
    fit_attention_model,
    filter_by_quality,
    build_passage_bags,
    score_quality,
)
from vereda.llm.quality_rules import Thresholds, apply_quality_rules, fit_ngram_model
from vereda.llm.text_blocks import TextBlock
from vereda.llm.training import SampleLimits, sample_labelled_texts

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = make_labelled_corpus(seed=1, count=300)
    return documents(spark, texts, quality=labels)


@pytest.fixture(scope="module")
def ngram_model(training):
    return fit_ngram_model(training, training)


@pytest.fixture(scope="module")
def attention_model(training):
    return fit_attention_model(training, training)


def accuracy(predictions, labels):
    return np.mean(
        [predictions[doc_id] == label for doc_id, label in enumerate(labels)]
    )


def test_sample_respects_limits_and_ignores_partitioning_and_duplicates(training):
    limits = SampleLimits(rows=50)
    sample = sample_labelled_texts(training, training, limits)
    assert len(sample) == 50
    assert sample.equals(
        sample_labelled_texts(
            training.union(training).repartition(7), training.union(training), limits
        )
    )
    byte_limited_sample = sample_labelled_texts(
        training, training, SampleLimits(text_bytes=40_000)
    )
    assert 30_000 < sum(map(len, byte_limited_sample["text"].to_pylist())) <= 40_000


def test_long_texts_are_sampled_unless_they_exceed_byte_limit(spark):
    docs = documents(
        spark,
        [word * 160_000 for word in ("good ", "#### ", "fine ", "$$$$ ")],
        quality=[1, 0, 1, 0],
    )
    assert len(sample_labelled_texts(docs, docs, SampleLimits())) == 4
    with pytest.raises(ValueError, match="longer than the sample's bound"):
        sample_labelled_texts(docs, docs, SampleLimits(text_bytes=1000))


def test_sample_keeps_only_binary_labels_with_matching_documents(spark):
    rows = [(0, 1), (0, 0), (1, None), (2, 7), (3, 1), (9, 1), (None, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    sample = sample_labelled_texts(
        documents(spark, ["a", "b", "c", None]), labels_df, SampleLimits()
    ).sort_by("doc_id")
    assert sample.drop_columns("bytes").to_pydict() == {
        "doc_id": [0, 3],
        "label": [0, 1],
        "text": [b"a", b""],
    }


def test_text_counts_match_reference(spark, ngram_model):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aé#  \n\r\xa0", k=rng.randint(0, 60))) for _ in range(2000)
    ]
    texts += [*with_copies(seed=3), junk(rng, 100), prose(rng, 300_000)]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts)), ngram_model
    )
    assert collect_by_doc_id(result_df, *COUNT_COLUMNS) == dict(
        enumerate(map(brute_force.text_counts, texts))
    )


def test_probabilities_and_kept_flags_match_reference(spark, ngram_model):
    texts = [*EDGE_CASE_TEXTS, *make_labelled_corpus(seed=8, count=30)[0]]
    results = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts), ngram_model),
        "probability",
        "kept",
        "base_failed",
    )
    for doc_id, text in enumerate(texts):
        expected = brute_force.ngram_probability(
            text, ngram_model.weights, ngram_model.bias
        )
        assert results[doc_id][:2] == (
            pytest.approx(expected),
            expected >= 0.5 and not results[doc_id][2],
        )


def test_attention_scores_match_reference(spark, attention_model):
    texts = [
        *EDGE_CASE_TEXTS,
        " again and again" * 50,
        *make_labelled_corpus(seed=8, count=30)[0],
    ]
    expected = [
        brute_force.attention_score(text, attention_model.weights) for text in texts
    ]
    scores = collect_by_doc_id(
        score_quality(documents(spark, texts), attention_model), "score"
    )
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-6)


def test_base_rules_at_threshold_boundaries(spark, ngram_model):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        None,
        *map(
            " ".join,
            [
                distinct_words[:49],
                distinct_words,
                distinct_words + ["x"] * 50,
                distinct_words + ["x"] * 51,
            ],
        ),
    ]
    result_df = apply_quality_rules(
        documents(spark, texts), ngram_model, Thresholds(min_probability=0)
    )
    assert collect_by_doc_id(result_df, "base_failed", "kept") == {
        doc_id: (doc_id not in (2, 3), doc_id in (2, 3)) for doc_id in range(5)
    }


def test_both_models_are_accurate_on_unseen_texts(spark, ngram_model, attention_model):
    texts, labels = make_labelled_corpus(seed=4, count=200)
    assert (
        accuracy(
            collect_by_doc_id(
                apply_quality_rules(documents(spark, texts), ngram_model), "kept"
            ),
            labels,
        )
        >= 0.97
    )
    assert (
        accuracy(
            collect_by_doc_id(
                score_quality(documents(spark, texts), attention_model), "predicted"
            ),
            labels,
        )
        >= 0.97
    )


def test_probabilities_are_calibrated_under_label_noise(spark):
    rng = random.Random(5)
    texts = [make_text(rng, 60) for _ in range(1000) for make_text in (junk, prose)]
    docs = documents(
        spark, texts, quality=[i % 2 ^ (rng.random() < 0.2) for i in range(2000)]
    )
    model = fit_ngram_model(docs, docs.filter("doc_id >= 400"))
    probabilities = collect_by_doc_id(apply_quality_rules(docs, model), "probability")
    means = [
        np.mean([probabilities[doc_id] for doc_id in range(start, 400, 2)])
        for start in (0, 1)
    ]
    assert means == pytest.approx([0.2, 0.8], abs=0.08)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in AttentionModel.untrained(rng).weights.items()
    }
    texts, labels = make_labelled_corpus(seed=7, count=5)
    bags, labels = build_passage_bags(
        TextBlock(pa.record_batch({"text": texts}))
    ), np.array(labels)

    def compute_loss(overrides):
        scores = AttentionOutput(weights | overrides, bags).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in AttentionOutput(weights, bags).gradients(labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        difference = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert difference == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)


def test_attention_locates_low_quality_passage_at_end_of_long_text(
    spark, attention_model
):
    rng = random.Random(8)
    clean_text = prose(rng, 64 * 18)
    all_caps_text = " ".join(word.upper() + "!!" for word in prose(rng, 128).split())
    docs = documents(spark, [clean_text, f"{clean_text} {all_caps_text}"])
    results = collect_by_doc_id(
        score_quality(docs, attention_model), "predicted", "top_passage"
    )
    assert results[0][0] == 1
    assert results[1] in [(0, 18), (0, 19)]


def test_edge_case_rows_are_scored_by_text_only(spark, attention_model):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(9), 300_000)] * 2
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1, *range(2, len(texts) - 1)])
    )
    scores = [row.score for row in score_quality(docs, attention_model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(scores) // 2] == scores[len(scores) // 2 :]
    assert scores[0] == scores[1]
    filtered_df = filter_by_quality(docs, attention_model, threshold=scores[4])
    assert filtered_df.collect() == [
        row for row, score in zip(docs.collect(), scores) if score >= scores[4]
    ]


def test_scores_default_to_one_half_without_labels(spark, training):
    docs = documents(spark, ["some words", None])
    labels_df = training.limit(0)
    assert collect_by_doc_id(
        apply_quality_rules(docs, fit_ngram_model(docs, labels_df)), "probability"
    ) == {0: 0.5, 1: 0.5}
    assert collect_by_doc_id(
        score_quality(docs, fit_attention_model(docs, labels_df)), "score"
    ) == {0: 0.5, 1: 0.5}


def test_empty_input(spark, ngram_model, attention_model):
    empty_df = documents(spark, [])
    assert apply_quality_rules(empty_df, ngram_model).collect() == []
    assert (
        score_quality(empty_df, attention_model).collect()
        == filter_by_quality(empty_df, attention_model).collect()
        == []
    )
