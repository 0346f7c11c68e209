"""Sample the documents most similar to a target corpus, using importance resampling on hashed n-grams.

Implements Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (2023):

1. Count n-grams per hash bucket in the source and target corpora. Each bucket's *gain* is the log
   ratio of its target frequency to its source frequency, with add-one smoothing.
2. A document's *weight* is the sum of its n-grams' gains, and its *score* is the weight plus Gumbel noise
   seeded by its id. Selecting the top scores is equivalent to weighted sampling without replacement.
3. Materialize the scores once and binary search for the cutoff using exact counts. This avoids a global
   sort of the corpus; only the sampled rows are range-partitioned, to assign their ranks.

Logarithms are stored as fixed-point integers (thousandths, rounded down), so sums are exact and results
do not depend on partitioning. ASCII letters are lowercased, and a word is a run of ASCII letters, digits
and non-ASCII characters. An n-gram is its words joined by single spaces, and its bucket is its CRC-32
modulo the number of buckets.

Null and empty texts have no n-grams and a weight of 0. Texts are loaded whole, so a task needs about
30 times the size of its longest text in memory. Rows with a null id are counted and weighted, but have
no score and are never sampled. Duplicate rows are separate candidates, so the cutoff may select only
some of them. Ties go to the smaller id. An empty target has uniform frequencies, and an empty corpus
produces an empty result.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.concurrency import run_concurrently
from vereda.llm import arrays, checksums
from vereda.llm.text_blocks import (
    TextBlock,
    make_text_udf,
    set_default_arrow_batch_size,
    iter_text_blocks,
    text_bytes,
    texts,
)
from vereda.operators.numbering import number_rows
from vereda.storage.scratch import stage

# Fixed-point scale for gains, weights and scores, which are natural logarithms.
SCALE = 1000

# Byte lookup table that lowercases ASCII letters and maps word separators to spaces.
_NORMALIZE_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: n-grams of 1 to ``longest`` words, hashed into ``buckets`` buckets."""

    longest: int = 3
    buckets: int = 10_000

    def of(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram buckets, indexed by n-gram length and start word, and each text's word offsets.

        N-grams that would extend past the end of their text get a sentinel bucket after the last real one.
        """
        normalized = arrays.binary_column(
            _NORMALIZE_TABLE.take(block.data), block.offsets
        )
        words = TextBlock(pa.record_batch({"text": normalized})).words
        ngram_crcs = checksums.compute_crcs(words.letters, words.letter_offsets)
        lengths = np.diff(words.letter_offsets)
        space_prefixed_crcs = checksums.combine_crcs(
            zlib.crc32(b" "), ngram_crcs, lengths
        )
        buckets = np.full((self.longest, len(words)), self.buckets, np.uint32)
        for shift, row in enumerate(buckets):
            if shift:
                ngram_crcs = checksums.combine_crcs(
                    ngram_crcs[:-1], space_prefixed_crcs[shift:], lengths[shift:] + 1
                )
            np.copyto(
                row[: len(ngram_crcs)],
                ngram_crcs % self.buckets,
                where=words.remaining[: len(ngram_crcs)] > shift,
            )
        return buckets, words.offsets


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample a fraction ``share`` of the documents with at least ``min_words`` words, rounding down."""

    share: float = 0.05
    min_words: int = 20
    seed: int = 42

    def size(self, num_candidates: int) -> int:
        if not 0 <= self.share <= 1:
            raise ValueError(f"the share to draw must be from 0 to 1, not {self.share}")
        return math.floor(Fraction(str(self.share)) * num_candidates)

    def noise(self) -> Column:
        """Return deterministic Gumbel noise that depends only on the seed and ``doc_id``."""
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return F.floor(-SCALE * F.log(-F.log(uniform)))


def count_ngrams_by_bucket(
    docs: DataFrame, features: FeatureConfig = FeatureConfig()
) -> np.ndarray:
    """Count the n-grams in ``text`` per bucket. Each task emits at most one row per bucket, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets + 1, np.int64)
        for block in iter_text_blocks(batches):
            counts += np.bincount(features.of(block)[0].ravel(), minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "grams": counts[nonempty_buckets]}
        )

    set_default_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket bigint, grams bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("grams").toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (``gains``) of target to source n-gram frequency."""

    features: FeatureConfig
    gains: np.ndarray

    def measure(self, block: TextBlock) -> pa.StructArray:
        """Compute ``n_words``, ``n_features`` and ``weight`` for each text."""
        buckets, offsets = self.features.of(block)
        ngram_counts = np.count_nonzero(buckets < self.features.buckets, axis=0)
        gains = np.append(self.gains, 0).take(buckets).sum(axis=0)
        metrics = [
            np.diff(offsets),
            arrays.row_sums(ngram_counts, offsets),
            arrays.row_sums(gains, offsets),
        ]
        return pa.StructArray.from_arrays(metrics, ["n_words", "n_features", "weight"])


def fit_importance(
    docs: DataFrame, target: DataFrame, features: FeatureConfig = FeatureConfig()
) -> ImportanceModel:
    """Fit an importance model from the n-gram frequencies in the ``text`` columns of ``docs`` and ``target``."""
    source_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: count_ngrams_by_bucket(docs, features) + 1,
        lambda: count_ngrams_by_bucket(target, features) + 1,
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        features,
        np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64),
    )


def build_top_n_filter(df: DataFrame, keys: Sequence[Column], n: int) -> Column:
    """Build a predicate that matches exactly the first ``n`` rows in ascending ``keys`` order.

    The keys must be integers and together identify each row uniquely. Each binary search step runs one
    aggregation over the remaining key range and at least halves it. If the cutoff falls within a tie,
    the search recurses on the tied rows using the next key.
    """
    key, *tie_breakers = keys
    low, high, rows_in_range = df.agg(F.min(key), F.max(key), F.count("*")).first()
    if not n or not rows_in_range:
        return F.lit(False)
    while low < high and n < rows_in_range:
        in_lower_half = key <= (low + high) // 2
        agg_exprs = (
            F.count_if(in_lower_half),
            F.max(F.when(in_lower_half, key)),
            F.min(F.when(~in_lower_half, key)),
        )
        lower_count, lower_max, upper_min = (
            df.filter(key.between(low, high)).agg(*agg_exprs).first()
        )
        if lower_count >= n:
            high, rows_in_range = lower_max, lower_count
        else:
            low = upper_min
            n = n - lower_count
            rows_in_range = rows_in_range - lower_count
    if n >= rows_in_range:
        return key <= high
    return (key < low) | (
        (key == low) & build_top_n_filter(df.filter(key == low), tie_breakers, n)
    )


def _score_and_split(
    df: DataFrame, model: ImportanceModel, sampling: SamplingConfig
) -> tuple[DataFrame, DataFrame]:
    """Score rows by ``doc_id`` and binary ``text``, and return the sampled rows (with ``rank``) and the rest."""
    set_default_arrow_batch_size(df.sparkSession)
    metrics = make_text_udf(
        model.measure, "n_words bigint, n_features bigint, weight bigint"
    )("text")
    scored = df.withColumn("text", metrics).select("*", "text.*").drop("text")
    # The serial column is only a tie-breaker for duplicate rows.
    scored = scored.withColumns(
        {
            "score": F.col("weight") + sampling.noise(),
            "serial": F.monotonically_increasing_id(),
        }
    )
    scored = stage(scored)
    is_eligible = (F.col("n_words") >= sampling.min_words) & F.col("score").isNotNull()
    candidates = scored.filter(is_eligible)
    sort_keys = [-F.col("score"), F.col("doc_id"), F.col("serial")]
    is_sampled = is_eligible & build_top_n_filter(
        candidates, sort_keys, sampling.size(candidates.count())
    )
    return number_rows(scored.filter(is_sampled), sort_keys, "rank")[0], scored.filter(
        ~is_sampled
    )


def rank_by_importance(
    docs: DataFrame, model: ImportanceModel, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for every row.

    Ranks start at 1 and are null for rows that are not sampled. Other input columns are ignored.
    """
    sampled, unsampled = _score_and_split(texts(docs), model, sampling)
    all_rows = sampled.unionByName(unsampled, allowMissingColumns=True)
    return all_rows.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(
    docs: DataFrame, model: ImportanceModel, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the sampled rows with all their original columns, adding or replacing ``rank``."""
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        text_bytes().alias("text"),
        F.struct("*").alias("row"),
    )
    sampled, _ = _score_and_split(rows, model, sampling)
    return sampled.select(
        F.col("row").withField("rank", F.col("rank")).alias("row")
    ).select("row.*")
