"""A quality classifier that learns which passages to attend to from document-level labels.

Each document is a bag of passages. The passages are encoded, pooled with gated attention, and the
pooled vector is scored (Ilse, Tomczak and Welling, "Attention-based deep multiple instance
learning", 2018). This lets one low-quality passage determine the score of a long text, where mean
pooling would dilute it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.llm.text_blocks import (
    TextBlock,
    map_blocks,
    set_default_arrow_batch_size,
    iter_text_blocks,
    text_bytes,
    texts,
)
from vereda.llm.training import SampleLimits, sample_labelled_texts, sigmoid

PASSAGE_WORDS = 64
THRESHOLD = 0.7

_WORD_BUCKETS = 128
_NUM_FEATURES = 256 + _WORD_BUCKETS + 4
_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 600, 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4

_SCORE_SCHEMA = (
    "doc_id bigint, score double, predicted int, n_passages bigint, top_passage bigint"
)


@dataclass(frozen=True)
class Bags:
    """Passages grouped by document: one ``features`` row per passage, and passage ``counts`` (never 0) per document."""

    features: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.counts)[:-1]

    def take(self, doc_indices: np.ndarray) -> "Bags":
        counts = self.counts[doc_indices]
        return Bags(
            self.features[arrays.concat_ranges(self.firsts[doc_indices], counts)],
            counts,
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.counts, axis=0)


def _sqrt_frequencies(
    values: np.ndarray, lengths: np.ndarray, num_bins: int, enough: int
) -> np.ndarray:
    """Return the square roots of each passage's relative value frequencies.

    Each vector has unit L2 norm, or a smaller norm if the passage has fewer than ``enough`` values.
    """
    counts = np.bincount(
        arrays.lengths_to_row_indices(lengths) * num_bins + values,
        minlength=len(lengths) * num_bins,
    ).reshape(-1, num_bins)
    return np.sqrt(counts / np.maximum(lengths, enough)[:, None], dtype=np.float32)


def build_passage_bags(block: TextBlock) -> Bags:
    """Split each text evenly by word count into passages and extract byte, word, repetition and length features."""
    words = block.words
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    rows = arrays.lengths_to_row_indices(counts)
    passage_indices = arrays.concat_ranges(0, counts)
    word_offsets = np.append(
        words.offsets[rows] + passage_indices * words.counts[rows] // counts[rows],
        len(words),
    )
    byte_starts = np.where(
        passage_indices > 0,
        np.append(words.starts, 0)[word_offsets[:-1]],
        block.offsets[rows],
    )
    n_words = np.diff(word_offsets)
    n_bytes = np.diff(byte_starts, append=len(block.data))

    hashes = words.hashes()
    equals_next_word = (hashes == np.roll(hashes, -1)) & (words.remaining > 1)
    features = [
        _sqrt_frequencies(block.data, n_bytes, 256, enough=2 * PASSAGE_WORDS),
        _sqrt_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int64),
            n_words,
            _WORD_BUCKETS,
            enough=PASSAGE_WORDS // 2,
        ),
        arrays.row_sums(equals_next_word, word_offsets) / np.maximum(n_words, 1),
        arrays.row_sums(words.repeated(3), word_offsets) / np.maximum(n_words, 1),
        n_words / PASSAGE_WORDS,
        n_words / np.maximum(n_bytes, 1),
    ]
    return Bags(
        np.column_stack(
            [feature.astype(np.float32, copy=False) for feature in features]
        ),
        counts,
    )


class AttentionOutput:
    """The activations and scores from one forward pass over a batch of bags."""

    def __init__(self, weights: dict[str, np.ndarray], bags: Bags):
        self.weights, self.bags = weights, bags
        self.encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        attention_logits = (self.content * self.gate) @ weights["salience"]
        exp_logits = np.exp(
            attention_logits
            - bags.spread(np.maximum.reduceat(attention_logits, bags.firsts))
        )
        self.attention = exp_logits / bags.spread(bags.total(exp_logits))
        self.pooled = bags.total(self.attention[:, None] * self.encoded)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the bags' mean logistic loss with respect to each weight."""
        weights, bags = self.weights, self.bags
        grad_output = (self.scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_output, weights["output"]))
        grad_attention_logits = self.attention * (
            grad_pooled * (self.encoded - bags.spread(self.pooled))
        ).sum(axis=1)
        grad_gated = np.outer(grad_attention_logits, weights["salience"])
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded = (self.attention[:, None] * grad_pooled + grad_via_attention) * (
            1 - self.encoded**2
        )
        return {
            "encoder": bags.features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "salience": (self.content * self.gate).T @ grad_attention_logits,
            "output": self.pooled.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }


@dataclass(frozen=True)
class AttentionModel:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "AttentionModel":
        """Return a newly initialized model that scores every text 0.5."""
        return cls(
            {
                "encoder": rng.normal(0, 0.1, (_NUM_FEATURES, _HIDDEN)),
                "encoder_bias": np.zeros(_HIDDEN),
                "content": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
                "gate": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
                "salience": rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
                "output": np.zeros(_HIDDEN),
                "output_bias": np.zeros(1),
            }
        )

    @property
    def is_trained(self) -> bool:
        return bool(self.weights["output"].any())

    def learn(self, bags: Bags, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Train in place with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in (
                AttentionOutput(self.weights, bags.take(batch))
                .gradients(labels[batch])
                .items()
            ):
                gradient = gradient + _WEIGHT_DECAY * self.weights[name]
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )


def fit_attention_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> AttentionModel:
    """Fit the model on a sample from ``sample_labelled_texts``. Without labels, it stays untrained and always scores 0.5."""
    sample = sample_labelled_texts(docs, labels, limits)
    rng = np.random.default_rng(seed)
    model = AttentionModel.untrained(rng)
    if block_bags := [
        build_passage_bags(block) for block in iter_text_blocks(sample.to_batches())
    ]:
        bags = Bags(
            np.concatenate([part.features for part in block_bags]),
            np.concatenate([part.counts for part in block_bags]),
        )
        model.learn(bags, sample["label"].to_numpy(), rng)
    return model


def _score_block(
    block: TextBlock, model: AttentionModel
) -> tuple[np.ndarray, AttentionOutput]:
    output = AttentionOutput(model.weights, build_passage_bags(block))
    # Floating-point error in matrix products varies with the block shape, so round to keep scores deterministic.
    return output.scores.round(9), output


def score_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row of ``docs`` independently on its full ``text``, without a shuffle.

    ``score`` is the probability of good quality, and ``predicted`` is 1 if it is at least ``threshold``.
    ``top_passage`` is the zero-based index, among the ``n_passages``, of the first passage with the highest
    attention weight. A null or empty text is scored as one empty passage. Duplicate rows and rows with a
    null id are all scored, other columns are ignored, and empty input gives empty output.
    """

    def compute_scores(block: TextBlock) -> Iterator[pa.RecordBatch]:
        scores, output = _score_block(block, model)
        counts = output.bags.counts
        bag_starts = output.bags.firsts
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
                "n_passages": counts,
                "top_passage": np.lexsort(
                    (-output.attention.round(9), arrays.lengths_to_row_indices(counts))
                )[bag_starts]
                - bag_starts,
            }
        )

    return map_blocks(texts(docs), compute_scores, _SCORE_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` predicts to be good, without modifying or shuffling them."""

    def meets_threshold(column: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": column})])
        return pa.concat_arrays(
            [pa.array(_score_block(block, model)[0] >= threshold) for block in blocks]
        )

    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(F.arrow_udf(meets_threshold, "boolean")(text_bytes()))
