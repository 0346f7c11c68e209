"""Tests for the PII patterns, character tagger and windowed tagging. All addresses and numbers are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from vereda.llm import arrays, crf
from vereda.llm.char_tagger import _CHAR_CLASSES, PADDING, Tagger, TrainingConfig
from vereda.llm.personal_data import detect_pii, fit_tagger, redact
from vereda.llm.personal_examples import (
    LABELLED_SCHEMA,
    HARD_NEGATIVE_FORMATS,
    PII_FORMATS,
    build_labelled_examples,
    generate_fake_value,
)
from vereda.llm.personal_patterns import KINDS, find_pattern_spans
from vereda.llm.window_tagging import WindowConfig, extract_symbols, tag_spans

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "_",
    "0",
    "25",
    "256",
    "1.2.",
    "b.c",
    "4111111111111111",
    "555 0100",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = [rng.choice([prose, prose, prose, junk])(rng, 200) for _ in range(200)]
    return fit_tagger(
        build_labelled_examples(documents(spark, texts + EDGE_CASE_TEXTS))
    )


def random_tagger(seed, num_kinds=2):
    rng = np.random.default_rng(seed)
    return Tagger(
        *(
            rng.normal(0, 1, param.shape)
            for param in Tagger.untrained(
                num_kinds, TrainingConfig(embedding=2, hidden=3)
            )
        )
    )


def reference_scores(tagger, symbols):
    """Compute the bidirectional LSTM's tag scores one character and one direction at a time."""
    scores = np.tile(tagger.bias, (len(symbols), 1))
    for gates, readout, positions in zip(
        tagger.gates, tagger.readout, (range(len(symbols)), range(len(symbols))[::-1])
    ):
        hidden = cell = np.zeros(readout.shape[1])
        for pos in positions:
            embedding = (
                tagger.classes[_CHAR_CLASSES[symbols[pos]]]
                + tagger.characters[symbols[pos]]
            )
            input_gate, output_gate, candidate = np.split(
                gates @ np.concatenate([hidden, embedding, [1]]), 3
            )
            input_gate = 1 / (1 + np.exp(-2 * input_gate))
            output_gate = 1 / (1 + np.exp(-2 * output_gate))
            cell = (1 - input_gate) * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            scores[pos] += readout @ hidden
    return scores


def score_all_paths(scores, transitions):
    paths = itertools.product(range(len(transitions)), repeat=len(scores))
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[[0, *path], [*path, 0]].sum()
        for path in paths
    }


def reference_best_path(scores, transitions):
    best = {0: (0.0, [])}
    for emissions in scores:
        candidates = [
            [
                (total + transitions[prev_tag, tag], path)
                for prev_tag, (total, path) in best.items()
            ]
            for tag in range(5)
        ]
        candidates = [
            max(tag_candidates, key=lambda candidate: candidate[0])
            for tag_candidates in candidates
        ]
        best = {
            tag: (total + emissions[tag], [*path, tag])
            for tag, (total, path) in enumerate(candidates)
        }
    return best[
        max(best, key=lambda last_tag: best[last_tag][0] + transitions[last_tag, 0])
    ][1]


def collect_tagged_spans(tagger, texts, window_config=WindowConfig()):
    encoded = [text.encode() for text in texts]
    symbol_arrays = extract_symbols(
        np.frombuffer(b"".join(encoded), np.uint8),
        arrays.lengths_to_offsets(np.array(list(map(len, encoded)))),
    )
    return set(
        zip(
            *(
                column.tolist()
                for column in tag_spans(tagger, *symbol_arrays, window_config)
            )
        )
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_pattern_spans_match_reference(text):
    assert [
        (KINDS[kind], start, end) for kind, start, end in find_pattern_spans(text)
    ] == brute_force.find_pii_matches(text)


def test_patterns_handle_very_long_words_and_numbers():
    text = f"{'x' * 500_000} @ {'9' * 500_000} . {'0' * 9000}1.2.3.4"
    assert find_pattern_spans(text) == [
        (KINDS.index("ip"), len(text) - 9007, len(text))
    ]


def test_scores_match_reference_lstm_regardless_of_padding():
    tagger = random_tagger(0)
    texts = [b"a1 @Z\xc3", b"b."]
    scores = tagger.scores(
        np.array([list(text.ljust(8, bytes([PADDING]))) for text in texts], np.uint8).T
    )
    for column, text in enumerate(texts):
        assert scores[: len(text), :, column] == pytest.approx(
            reference_scores(tagger, text)
        )


@pytest.mark.parametrize("seed", range(3))
def test_crf_loss_and_viterbi_path_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    lengths = [1, 2, 3, 4] * 10
    scores = rng.normal(0, 1, (4, 5, 40))
    transitions = rng.normal(0, 1, (5, 5)) + crf.build_transition_mask(5)
    scores[:, 0] += np.linspace(0, 5, 40)
    valid_mask = np.arange(4)[:, None] < lengths
    tags = crf.viterbi_decode(scores, transitions, valid_mask)
    losses, _, _ = crf.losses_and_gradients(scores, transitions, tags, valid_mask)
    assert 0 < tags.any(axis=0).sum() < 40
    for column, length in enumerate(lengths):
        path_scores = score_all_paths(scores[:length, :, column], transitions)
        assert tuple(tags[:length, column]) == max(path_scores, key=path_scores.get)
        assert losses[column] == pytest.approx(
            np.logaddexp.reduce(list(path_scores.values())) - max(path_scores.values())
        )


def test_gradients_match_finite_differences():
    tagger = random_tagger(1)
    rng = np.random.default_rng(2)
    symbols = np.array([list(b"a1 @Z"), list(b"b.9\x80\x80")], np.uint8).T
    tags = np.array([[1, 2, 0, 3, 1], [0, 3, 4, 0, 0]], np.uint8).T
    for name, gradient in (
        tagger.losses_and_gradients(symbols, tags)[1]._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        perturbed_taggers = (
            tagger._replace(**{name: getattr(tagger, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            perturbed.losses_and_gradients(symbols, tags)[0].sum()
            for perturbed in perturbed_taggers
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize(("width", "overlap"), [(10, 4), (8, 4), (7, 0)])
def test_merged_windows_match_reference_weighted_vote(width, overlap):
    tagger = random_tagger(3)
    rng = random.Random(0)
    expected = set()
    texts = [
        "".join(rng.choices("aB1 .@é", k=length))
        for length in (0, 1, 4, 10, 11, 0, 60, 61)
    ]
    for row, text in enumerate(texts):
        symbols = [character.encode()[0] for character in text]
        votes = np.zeros((len(text), 5))
        for start in range(0, max(len(text) - overlap, bool(text)), width - overlap):
            path = reference_best_path(
                reference_scores(tagger, symbols[start : start + width]),
                tagger.transitions,
            )
            for pos, tag in enumerate(path):
                edge_distances = [pos + 1] * (start > 0) + [width - pos] * (
                    start + width < len(text)
                )
                votes[start + pos, tag] += min([overlap + 1, *edge_distances])
        votes[~votes[:, 1:].any(axis=1), 1:] = -np.inf
        spans = zip(
            *crf.tags_to_spans(
                np.array(reference_best_path(votes, crf.build_transition_mask(5)), int)
            )
        )
        expected |= {(row, kind, first, last + 1) for kind, first, last in spans}
    assert (
        expected
        and collect_tagged_spans(tagger, texts, WindowConfig(width, overlap))
        == expected
    )


@pytest.mark.parametrize("windows", [WindowConfig(), WindowConfig(128, 64)])
def test_accuracy_on_unseen_texts_and_values(tagger, windows):
    rng = random.Random(99)
    texts = []
    expected = set()
    for row in range(600):
        kind = rng.choice([*KINDS, None, None])
        prefix = prose(rng, rng.randint(1, 150))
        value = generate_fake_value(
            rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)),
            ["maria", "lopez", "post", "kim", "web"],
            rng,
        )
        texts.append(f"{prefix} {value} {prose(rng, rng.randint(0, 60))}")
        if kind:
            expected.add(
                (row, KINDS.index(kind), len(prefix) + 1, len(prefix) + 1 + len(value))
            )
    predicted = collect_tagged_spans(tagger, texts, windows)
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_detects_and_redacts_pattern_and_tagger_spans_in_edge_case_rows(spark, tagger):
    long_text = f"{prose(random.Random(1), 200_000)} ana [at] post [dot] org then"
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 ana@post.org, or (555) 010-4477 then",
        "on +1.202.255.100 in",
        long_text,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    spans_by_doc = collect_by_doc_id(detect_pii(docs, tagger), "spans")
    assert not any(spans_by_doc[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS)))
    assert [
        list(map(tuple, spans_by_doc[doc_id]))
        for doc_id in range(len(EDGE_CASE_TEXTS), len(texts))
    ] == [
        [("email", 2, 14, True), ("phone", 19, 33, False)],
        [("ip", 4, 17, True), ("phone", 3, 17, True)],
        [("email", len(long_text) - 28, len(long_text) - 5, False)],
    ]
    redacted_df = redact(docs, tagger)
    assert redacted_df.columns == docs.columns
    expected = [
        *EDGE_CASE_TEXTS,
        "😀 [EMAIL], or [PHONE] then",
        "on [PHONE] in",
        long_text[:-28] + "[EMAIL] then",
    ]
    assert collect_by_doc_id(redacted_df, "text") == dict(enumerate(expected))


def test_handles_duplicate_rows_null_ids_and_invalid_utf8(spark, tagger):
    docs = documents(spark, [" ana@post.org"] * 3, [1, 1, None])
    docs = docs.withColumn("text", F.concat(F.lit(b"\x80").cast("string"), "text"))
    spans_df = detect_pii(docs, tagger).select("doc_id", F.inline("spans"))
    assert collect_tuples(spans_df) == [
        (doc_id, "email", 2, 14, True) for doc_id in (1, 1, None)
    ]


def test_tagger_learns_new_format_from_custom_labels(spark):
    rng = random.Random(0)
    rows = [(None, None), ("x", [None, ("name", 0, 1), ("ip", None, 1), ("ip", 5, 9)])]
    for _ in range(300):
        prefix = prose(rng, rng.randint(1, 25))
        rows.append(
            (
                f"{prefix} ext~{rng.randint(100, 999)} on",
                [("phone", len(prefix) + 1, len(prefix) + 8)],
            )
        )
    custom_tagger = fit_tagger(
        spark.createDataFrame(rows, LABELLED_SCHEMA), training=TrainingConfig(steps=80)
    )
    assert collect_tagged_spans(custom_tagger, ["thé ext~123 reon"]) == {
        (0, KINDS.index("phone"), 4, 11)
    }


def test_only_patterns_detect_pii_without_training_examples(spark):
    untrained_tagger = fit_tagger(build_labelled_examples(documents(spark, [])))
    assert not detect_pii(documents(spark, []), untrained_tagger).collect()
    assert collect_tuples(
        redact(documents(spark, ["10.0.0.1 or 555-010-4477"]), untrained_tagger)
    ) == [(0, "[IP] or 555-010-4477")]
