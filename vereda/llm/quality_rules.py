"""Quality filtering with count-based heuristics followed by a calibrated n-gram model.

The model is a logistic regression on hashed word and character n-grams, with each n-gram type averaged
over the text. It is the mean of two models, each fitted on one fold of a labelled sample. Their
out-of-fold margins are calibrated with Platt scaling (Platt, "Probabilistic outputs for support vector
machines", 1999), so a fixed threshold has the same meaning regardless of the training sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vereda.llm import arrays
from vereda.llm.text_blocks import TextBlock, map_blocks, iter_text_blocks, texts
from vereda.llm.training import SampleLimits, sample_labelled_texts, sigmoid

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MAX_CHAR_NGRAM = 4

_FEATURE_BITS = 18
_EPOCHS = 4
_MIN_UPDATES = 2000
_LEARNING_RATE = 1.0

_VERDICT_SCHEMA = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, probability double"""


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _count_duplicate_lines(block: TextBlock) -> np.ndarray:
    """Count the lines in each text that contain a word and duplicate an earlier line."""
    is_newline = block.data == ord("\n")
    newlines = np.flatnonzero(is_newline)
    line_offsets = np.union1d(block.offsets, newlines + 1)
    line_ids = arrays.factorize(
        arrays.binary_column(
            block.data[~is_newline],
            line_offsets - np.searchsorted(newlines, line_offsets),
        )
    )
    has_word = np.diff(np.searchsorted(block.words.starts, line_offsets)) > 0
    keys = np.sort((block.row_at(line_offsets[:-1]) << 32 | line_ids)[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(block))


def _compute_text_stats(block: TextBlock) -> dict[str, np.ndarray]:
    words = block.words
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[block.data]
    )
    return {
        "n_words": words.counts,
        "word_chars": arrays.row_sums(
            _is_char_start(words.letters), words.letter_offsets[words.offsets]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, block.offsets)),
        "n_dup_lines": _count_duplicate_lines(block),
        "n_repeat_words": arrays.row_sums(words.repeated(REPEAT_WINDOW), words.offsets),
    }


def _next_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the next value at each position within a text, or 0 at the text's last position."""
    shifted = np.roll(values, -1)
    shifted[offsets[offsets > 0] - 1] = 0
    return shifted


def _extract_characters(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's UTF-8 bytes packed into an integer, and the character offsets of the texts."""
    starts = np.flatnonzero(_is_char_start(block.data))
    characters = block.data[starts].astype(np.uint64)
    lengths = np.diff(starts, append=len(block.data))
    multibyte = np.flatnonzero(lengths > 1)
    for byte_index in range(1, 4):
        multibyte = multibyte[lengths[multibyte] > byte_index]
        characters[multibyte] = (
            characters[multibyte] << 8 | block.data[starts[multibyte] + byte_index]
        )
    return characters, np.searchsorted(starts, block.offsets)


def _hash_ngrams(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index of every occurrence and the per-text offsets into that array."""

    def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - _FEATURE_BITS).view(np.int64)

    word_hashes = block.words.hashes()
    offsets = block.words.offsets
    yield to_feature_indices(word_hashes), offsets
    # Hash bigrams by the difference of their word hashes, so all immediately repeated words share one feature.
    yield to_feature_indices(
        arrays.mix64(word_hashes - _next_values(word_hashes, offsets))
    ), offsets

    characters, offsets = _extract_characters(block)
    ngram_hashes = characters * arrays.GOLDEN_GAMMA
    for _ in range(1, MAX_CHAR_NGRAM):
        ngram_hashes = _next_values(ngram_hashes, offsets)
        ngram_hashes += characters
        ngram_hashes *= arrays.GOLDEN_GAMMA
        yield to_feature_indices(ngram_hashes), offsets


@dataclass(frozen=True)
class NgramModel:
    """Calibrated hashed n-gram weights. A text's log-odds is the bias plus the mean weight of each n-gram type."""

    weights: np.ndarray
    bias: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        log_odds = np.full(len(block), self.bias, np.float64)
        for features, offsets in _hash_ngrams(block):
            log_odds += arrays.row_sums(
                self.weights[features], offsets, np.float64
            ) / np.maximum(np.diff(offsets), 1)
        return sigmoid(log_odds)


def _build_sparse_features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse feature vector as distinct feature indices and their values."""
    ngrams_by_type = list(_hash_ngrams(block))
    for row in range(len(block)):
        row_ngrams = [
            features[offsets[row] : offsets[row + 1]]
            for features, offsets in ngrams_by_type
        ]
        counts = np.array([len(ngrams) for ngrams in row_ngrams])
        features = pa.array(
            np.concatenate(row_ngrams, dtype=np.int32)
        ).dictionary_encode()
        values = np.bincount(
            features.indices, np.repeat(1 / np.maximum(counts, 1), counts)
        )
        yield np.array(features.dictionary), values.astype(np.float32)


def _fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Minimize the logistic loss with AdaGrad, whose per-feature step sizes suit both rare and frequent n-grams."""
    weights = np.zeros(1 << _FEATURE_BITS)
    sum_squared_grads = np.full(1 << _FEATURE_BITS, 1e-6)
    for _ in range(max(_EPOCHS, _MIN_UPDATES // (len(rows) + 1))):
        for (features, values), label in zip(rows, labels):
            features = features.astype(np.intp)
            gradient = (sigmoid(weights[features] @ values) - label) * values
            sum_squared_grads[features] = accumulated = (
                sum_squared_grads[features] + gradient**2
            )
            weights[features] -= _LEARNING_RATE * gradient / np.sqrt(accumulated)
    return weights


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method on Platt's smoothed labels."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return coefficients


def fit_ngram_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> NgramModel:
    """Fit and calibrate the model on a sample from ``sample_labelled_texts``. Without labels, every text scores 0.5."""
    sample = sample_labelled_texts(docs, labels, limits)
    rows = [
        row
        for block in iter_text_blocks(sample.to_batches())
        for row in _build_sparse_features(block)
    ]
    sample_labels = sample["label"].to_numpy()
    folds = (
        np.where(
            sample_labels == 1,
            np.cumsum(sample_labels == 1),
            np.cumsum(sample_labels == 0),
        )
        % 2
    )
    fold_weights = [
        _fit_weights(
            list(compress(rows, folds != held_out)), sample_labels[folds != held_out]
        )
        for held_out in (0, 1)
    ]
    margins = np.array(
        [
            fold_weights[fold][features] @ values
            for fold, (features, values) in zip(folds, rows)
        ]
    )
    slope, bias = _calibrate(margins, sample_labels)
    return NgramModel(
        (slope * np.mean(fold_weights, axis=0)).astype(np.float32), float(bias)
    )


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate the quality rules on the full ``text`` of each row of ``docs``, without a shuffle.

    ``word_chars`` counts characters in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_dup_lines``
    lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` words in trigrams
    that occur more than once. ``base_failed`` flags texts with too few words or too many repeated words.
    ``kept`` requires passing those checks and a good-quality ``probability`` of at least ``min_probability``.

    A null text is treated as empty: all its counts are 0 and it fails. Duplicate rows and rows with a
    null id are all evaluated, other columns are ignored, and empty input gives empty output.
    """

    def evaluate_block(block: TextBlock) -> Iterator[pa.RecordBatch]:
        stats = _compute_text_stats(block)
        probability = model.probabilities(block)
        failed = stats["n_words"] < thresholds.min_words
        failed |= (
            100 * stats["n_repeat_words"]
            > thresholds.max_repeat_percent * stats["n_words"]
        )
        flags = {
            "base_failed": failed,
            "kept": ~failed & (probability >= thresholds.min_probability),
        }
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                **stats,
                **flags,
                "probability": probability,
            }
        )

    return map_blocks(texts(docs), evaluate_block, _VERDICT_SCHEMA)
