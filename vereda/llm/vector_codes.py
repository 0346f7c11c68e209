"""Compress vectors to a few bytes each by product quantization, in exact integer arithmetic.

A vector is scaled, rounded down and split into equal subvectors. Each subspace has its own codebook, trained
by Lloyd's algorithm, and a vector's code lists the nearest centroid in each (Jégou, Douze and Schmid,
"Product quantization for nearest neighbor search", 2011).

Training reads every vector. Subvectors are counted and range-sorted once, so a vector that makes up a third of
the table becomes one row with a large weight. In each iteration, every task traverses a ``PartTrie`` over its
sorted subvectors and accumulates the leaves' weighted sums by nearest centroid. Only those sums are shuffled.
Integer arithmetic makes the result independent of partitioning.

A vector that is null, or has a null or non-finite component, is excluded from training and encoding. Shorter
vectors, including empty ones, are zero-padded to the longest length, rounded up to a whole number of subvectors.
Duplicate rows and rows without an id are all counted and encoded. Ties go to the lower centroid index. Scaled
components are clamped to ±2**62. An empty table produces empty codebooks and no codes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.llm.part_trie import PartTrie
from vereda.storage.scratch import workspace

_MAX_MAGNITUDE = 2**62
_BIGINT_UPPER_BOUND = 2**63


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    ``parts`` is the number of subvectors, ``entries`` the number of centroids per codebook,
    ``rounds`` the number of training iterations, and ``scale`` the fixed-point scale factor.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def _to_fixed_point(values: np.ndarray, scale: int) -> np.ndarray:
    bound = _MAX_MAGNITUDE / scale
    return np.floor(
        np.clip(np.asarray(values, np.float64), -bound, bound) * scale
    ).astype(np.int64)


def _split_subvectors(
    vectors: arrays.ArrowColumn, scale: int, num_subspaces: int, subvector_dim: int
) -> np.ndarray:
    """Split vectors into fixed-point subvectors, indexed by subspace, row and dimension."""
    values, offsets = arrays.get_values_and_offsets(vectors)
    lengths = np.diff(offsets)
    if lengths.max(initial=0) > num_subspaces * subvector_dim:
        raise ValueError(
            f"the codebooks are for vectors of at most {num_subspaces * subvector_dim} components"
        )
    padded = np.zeros((len(lengths), num_subspaces * subvector_dim), np.int64)
    padded[np.arange(num_subspaces * subvector_dim) < lengths[:, None]] = (
        _to_fixed_point(values, scale)
    )
    return padded.reshape(len(lengths), num_subspaces, subvector_dim).swapaxes(0, 1)


def _max_abs(*values: np.ndarray) -> int:
    return max(int(np.abs(array).max(initial=0)) for array in values)


def _overflow_safe_dtype(max_value: int) -> type:
    """Return int64 if it can hold ``max_value``, else ``object`` for Python integers, which are slow but never overflow."""
    return np.int64 if max_value < _BIGINT_UPPER_BOUND else object


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``), indexed by subspace, centroid and dimension, and their ``scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a digest of all components in order, to check whether codes were produced with these codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def _wide_enough_for(self, subvectors: np.ndarray) -> np.ndarray:
        num_subspaces, _, subvector_dim = self.entries.shape
        return self.entries.astype(
            _overflow_safe_dtype(
                num_subspaces
                * subvector_dim
                * (2 * _max_abs(subvectors, self.entries)) ** 2
            )
        )

    def add_assigned(
        self,
        subspace: int,
        subvectors: np.ndarray,
        weights: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        """Add sorted, distinct subvectors to their nearest centroids' ``totals``: weighted sums, then the total weight."""
        augmented = np.column_stack([subvectors, np.ones(len(subvectors), np.int64)])
        weighted = (
            augmented.astype(
                _overflow_safe_dtype(_max_abs(augmented) * int(weights.sum()))
            )
            * weights[:, None]
        )
        sums = np.zeros(totals.shape, weighted.dtype)
        for leaves in PartTrie(subvectors).nearest(
            self._wide_enough_for(subvectors)[subspace]
        ):
            np.add.at(sums, leaves.entry, weighted[leaves.first])
        totals += sums.astype(object)

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Return the ``code`` and quantization ``error`` of each vector."""
        num_subspaces, _, subvector_dim = self.entries.shape
        all_subvectors = _split_subvectors(
            vectors, self.scale, num_subspaces, subvector_dim
        )
        centroids = self._wide_enough_for(all_subvectors)
        codes = np.empty((len(vectors), num_subspaces), np.uint8)
        errors = np.zeros(len(vectors), centroids.dtype)
        for subspace, subvectors in enumerate(all_subvectors):
            order = np.lexsort(subvectors.T[::-1])
            run_starts, centroid_ids, distances = map(
                np.concatenate,
                zip(*PartTrie(subvectors[order]).nearest(centroids[subspace])),
            )
            run_lengths = np.diff(run_starts, append=len(order))
            codes[order, subspace] = np.repeat(centroid_ids, run_lengths)
            errors[order] += np.repeat(distances, run_lengths)
        overflow_mask = errors >= _BIGINT_UPPER_BOUND
        error = pa.array(
            np.where(overflow_mask, 0, errors).astype(np.int64), mask=overflow_mask
        )
        code = arrays.binary_column(
            codes.ravel(), np.arange(len(codes) + 1) * num_subspaces
        )
        return pa.StructArray.from_arrays([code, error], ["code", "error"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return vectors.filter(is_finite)


def _flip_sign_bits(raw_bytes: np.ndarray, itemsize: int) -> np.ndarray:
    """Flip the sign bit of each ``itemsize``-byte big-endian integer, so that they sort bytewise in numeric order."""
    flipped = raw_bytes.copy()
    flipped[::itemsize] ^= 0x80
    return flipped


def _count_distinct_subvectors(
    vectors: DataFrame, config: QuantizationConfig, subvector_dim: int, itemsize: int
) -> DataFrame:
    """Return the sorted, distinct subvectors (``part``) of each subspace (``position``) with their counts (``weight``).

    Each component is packed into ``itemsize`` bytes.
    """

    def pack_subvectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subspace, subvectors in enumerate(
                _split_subvectors(batch[0], config.scale, config.parts, subvector_dim)
            ):
                sortable_bytes = _flip_sign_bits(
                    subvectors.astype(f">i{itemsize}").ravel().view(np.uint8), itemsize
                )
                packed = arrays.binary_column(
                    sortable_bytes,
                    np.arange(len(subvectors) + 1) * subvector_dim * itemsize,
                )
                yield pa.record_batch(
                    {
                        "position": np.full(len(subvectors), subspace, np.int32),
                        "part": packed,
                    }
                )

    subvectors_df = vectors.select("embedding").mapInArrow(
        pack_subvectors, "position int, part binary"
    )
    return (
        subvectors_df.groupBy("position", "part")
        .agg(F.count("*").alias("weight"))
        .orderBy("position", "part")
    )


def _update_codebooks(
    codebooks: Codebooks, subvectors_df: DataFrame, itemsize: int
) -> Codebooks:
    """Run one Lloyd iteration: move each centroid with assigned subvectors to their mean, rounded down."""
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape
    shape = (num_subspaces, num_centroids, subvector_dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            subspaces = batch["position"].to_numpy()
            weights = batch["weight"].to_numpy()
            components = (
                _flip_sign_bits(
                    arrays.get_bytes_and_offsets(batch["part"])[0], itemsize
                )
                .view(f">i{itemsize}")
                .astype(np.int64)
            )
            for start, length in zip(*arrays.find_runs(subspaces)):
                run = slice(start, start + length)
                subspace = subspaces[start]
                codebooks.add_assigned(
                    subspace,
                    components.reshape(-1, subvector_dim)[run],
                    weights[run],
                    totals[subspace],
                )
        cells = np.flatnonzero(totals)
        sums = pa.array(map(Decimal, totals.ravel()[cells]), pa.decimal128(38, 0))
        yield pa.record_batch({"cell": cells, "total": sums})

    totals = np.zeros(shape, object)
    # Safe to collect: one row per codebook component, regardless of the number of vectors.
    totals_df = (
        subvectors_df.mapInArrow(
            compute_partial_sums, "cell bigint, total decimal(38,0)"
        )
        .groupBy("cell")
        .sum("total")
    )
    for cell, total in totals_df.collect():
        totals.flat[cell] = int(total)
    sums, weights = totals[..., :-1], totals[..., -1:]
    means = np.where(weights > 0, sums // np.maximum(weights, 1), codebooks.entries)
    return replace(codebooks, entries=means.astype(np.int64))


def fit_codebooks(
    vectors: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train codebooks on every ``embedding``, initializing the centroids from the rows with the smallest ``vec_id``.

    Ties on id are broken by the vector, and null ids sort last. If there are fewer rows than
    ``config.entries``, each codebook has one centroid per row. Other columns are ignored.
    """
    if config.parts < 1 or config.scale < 1 or not 1 <= config.entries <= 256:
        raise ValueError(
            "there must be at least one part, a scale of at least 1, and 1 to 256 entries"
        )
    vectors = _filter_valid_vectors(vectors.select("vec_id", "embedding"))
    agg_exprs = (
        F.max(F.size("embedding")),
        F.min(F.array_min("embedding")),
        F.max(F.array_max("embedding")),
    )
    max_dim, *value_range = (value or 0 for value in vectors.agg(*agg_exprs).first())
    subvector_dim = max(1, -(-max_dim // config.parts))
    max_magnitude = _max_abs(_to_fixed_point(value_range, config.scale))
    itemsize = next(size for size in (2, 4, 8) if max_magnitude < 2 ** (8 * size - 1))

    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _split_subvectors(
            seeds["embedding"], config.scale, config.parts, subvector_dim
        ),
        config.scale,
    )
    with workspace(vectors.sparkSession) as scratch:
        subvectors_df = scratch.stage(
            _count_distinct_subvectors(vectors, config, subvector_dim, itemsize)
        )
        for _ in range(config.rounds):
            codebooks = _update_codebooks(codebooks, subvectors_df, itemsize)
    return codebooks


def compress(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the rows with a valid ``embedding``, adding or replacing ``code`` and ``error``. Does not shuffle.

    The code has one byte per subvector. The error is the squared distance to the assigned centroids in
    scaled units, or null if that overflows a bigint.
    """

    def encode(embeddings: pa.Array) -> pa.Array:
        return codebooks.encode(embeddings)

    encoded_col = F.arrow_udf(encode, "code binary, error bigint")("embedding")
    encoded_df = _filter_valid_vectors(vectors).select(
        F.struct("*").alias("row"), encoded_col.alias("coded")
    )
    row_struct = (
        F.col("row")
        .withField("code", F.col("coded.code"))
        .withField("error", F.col("coded.error"))
    )
    return encoded_df.select(row_struct.alias("row")).select("row.*")


def reconstruct_vector(code: Column, codebooks: Codebooks) -> Column:
    """Decode a code into its approximate vector, in the original units. Returns null for a null code."""

    def decode(codes: pa.Array) -> pa.Array:
        num_subspaces, _, subvector_dim = codebooks.entries.shape
        centroid_ids, offsets = arrays.get_bytes_and_offsets(codes)
        values = (
            codebooks.entries[
                np.arange(len(centroid_ids)) % num_subspaces, centroid_ids
            ].ravel()
            / codebooks.scale
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets * subvector_dim, pa.int32()), values, mask=codes.is_null()
        )

    return F.arrow_udf(decode, "array<double>")(code)
