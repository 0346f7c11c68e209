"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

Each vector's residual from its shard's centroid is randomly rotated and quantized to one sign bit per
coordinate. Two scalars are stored with the code: a ``scale`` that makes the inner product estimate
unbiased, and a ``margin``, the standard deviation that bounds its error (Gao and Long,
"RaBitQ: quantizing high-dimensional vectors with a theoretical error bound", 2024). A vector is scored
exactly only if its upper bound reaches the query's pruning threshold (the ``floor`` column), an exact
score that at least k vectors are known to reach.

Codes stay bit-packed: for each code byte, a query has a lookup table of what its 256 values add to the estimate.

The index is a table of bounded-size shards, which are scanned in place and never shuffled. Queries are
broadcast in bounded-size blocks, and vectors are partitioned by id, so identical vectors do not cause skew.
Shards are scanned in waves of increasing size, and each query carries its threshold over from earlier waves.
As the index grows, a smaller fraction of it is scored exactly, and most shard scans return no rows.

Vectors that are null, empty or all zero, contain a null or non-finite value, or have a null id are
excluded. Only vectors of the same dimension are compared. Rows with the same id are deduplicated,
keeping the vector that sorts first. Extra columns are ignored, and empty input gives empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.operators.frames import create_literal_df
from vereda.sources.parquet import read_parquet
from vereda.storage.scratch import stage, workspace

# Target number of vector elements per index shard and per query block.
VALUES_PER_SHARD = 1 << 19
VALUES_PER_BLOCK = 1 << 22
# The width of the error bound in standard deviations. At 3, about one borderline neighbour in 700 is missed.
CONFIDENCE = 3.0

_WAVE_GROWTH = 8
_ESTIMATES_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-6
# Shorter vectors count as this many values, to allow for the overhead of the id, code and scalars.
_MIN_VALUES_PER_VECTOR = 32
_CODES_PER_BATCH = 1 << 10

_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SHARD_SCHEMA = """dimension int, shard bigint, ids array<bigint>, centroid array<double>, codes binary,
    scales array<double>, margins array<double>, vectors binary"""


@dataclass(frozen=True)
class Rotation:
    """A seeded random rotation. Short vectors are padded to ``least_bits`` first, which tightens the error bound."""

    seed: int = 0
    least_bits: int = 256

    def matrix(self, dimension: int) -> np.ndarray:
        num_bits = max(self.least_bits, dimension)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(num_bits, dimension))
        )
        return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class BitIndex:
    """An index of one-bit codes.

    ``shards`` has one row per shard, partitioned by ``wave``. ``waves`` maps each dimension to its wave count.
    """

    shards: DataFrame
    waves: dict[int, int]
    rotation: Rotation


def _partition_vectors(
    vectors: DataFrame, values_per_partition: int, partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the valid vectors and hash them into partitions of about ``values_per_partition`` elements.

    Returns the vectors and the partition count (``parts``) for each ``dimension``.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    valid = valid.select(
        F.col("vec_id").cast("bigint"), embedding, F.size(embedding).alias("dimension")
    )
    vectors_per_partition = values_per_partition / F.greatest(
        "dimension", F.lit(_MIN_VALUES_PER_VECTOR)
    )
    partition_counts = stage(
        valid.groupBy("dimension").agg(
            F.ceil(F.count("*") / vectors_per_partition).alias("parts")
        )
    )
    deduplicated = (
        valid.groupBy("dimension", "vec_id")
        .agg(F.min(embedding).alias("embedding"))
        .join(partition_counts, "dimension")
    )
    return (
        deduplicated.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), "parts")
        ).drop("parts"),
        partition_counts,
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        arrays.get_values_and_offsets(rows["embedding"])[0]
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _encode_shard(rows: pa.Table, rotation: Rotation) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows)
    centroid = vectors.mean(axis=0)
    unit_residuals, norms = _normalize_vectors(vectors - centroid)
    rotated = unit_residuals @ rotation.matrix(len(centroid))
    num_bits = rotated.shape[1]
    # Cosine similarity between each rotated residual and its code.
    code_cosines = np.where(
        norms > 0, np.abs(rotated).sum(axis=1) / np.sqrt(num_bits), 1
    )
    list_columns = {
        "ids": rows["vec_id"].to_numpy(),
        "centroid": centroid,
        "scales": norms / (code_cosines * np.sqrt(num_bits)),
        "margins": norms
        * np.sqrt(np.maximum(code_cosines**-2 - 1, 0) / (num_bits - 1)),
    }
    list_columns = {
        name: arrays.list_column(values, np.array([0, len(values)]))
        for name, values in list_columns.items()
    }
    dtype = "<f4" if rows["embedding"].type.value_type == pa.float32() else "<f8"
    binary_columns = {
        "codes": [np.packbits(rotated > 0, axis=1).tobytes()],
        "vectors": [vectors.astype(dtype).tobytes()],
    }
    return pa.table(
        {
            "dimension": rows["dimension"][:1],
            "shard": rows["shard"][:1],
            **binary_columns,
            **list_columns,
        }
    )


def build_index(
    vectors: DataFrame,
    rotation: Rotation = Rotation(),
    shard_numbers: int = VALUES_PER_SHARD,
) -> BitIndex:
    """Index every valid row of a DataFrame with ``vec_id`` and ``embedding`` columns. No training sample is needed."""
    partitioned, _ = _partition_vectors(vectors, shard_numbers, "shard")
    shards = partitioned.groupBy("dimension", "shard").applyInArrow(
        lambda shard: _encode_shard(shard, rotation), _SHARD_SCHEMA
    )
    # The first wave has one shard per core.
    round_index = F.floor(
        F.col("shard") / vectors.sparkSession.sparkContext.defaultParallelism
    )
    shards = stage(
        shards.withColumn("wave", F.ceil(F.log(float(_WAVE_GROWTH), round_index + 1))),
        partition_by="wave",
    )
    return BitIndex(
        shards,
        dict(shards.groupBy("dimension").agg(F.max("wave") + 1).collect()),
        rotation,
    )


class Shard:
    """A searchable shard, deserialized from one row of the index."""

    def __init__(self, row: pa.Table, rotation: Rotation):
        list_columns = (
            arrays.get_values_and_offsets(row[name])[0]
            for name in ("ids", "centroid", "scales", "margins")
        )
        self.ids, self.centroid, self.scales, self.margins = list_columns
        codes, vectors = (
            arrays.get_bytes_and_offsets(row[name])[0].reshape(len(self.ids), -1)
            for name in ("codes", "vectors")
        )
        self.codes, self.vectors = codes, vectors.view(
            f"<f{vectors.shape[1] // len(self.centroid)}"
        )
        rotation_matrix = rotation.matrix(len(self.centroid))
        self.turn = np.pad(
            rotation_matrix, [(0, 0), (0, -rotation_matrix.shape[1] % 8)]
        )

    def estimates(self, unit_queries: np.ndarray) -> np.ndarray:
        """Estimate the inner product of each normalized query (one per row) with every vector in the shard."""
        rotated = (self.turn.T @ unit_queries.T).astype(np.float32)
        lookup_tables = _BYTE_TO_SIGNS @ rotated.reshape(-1, 8, len(unit_queries))
        code_products = np.zeros((len(self.ids), len(unit_queries)), np.float32)
        for start in range(0, len(self.ids), _CODES_PER_BATCH):
            batch = slice(start, start + _CODES_PER_BATCH)
            for table, code_bytes in zip(lookup_tables, self.codes[batch].T):
                code_products[batch] += table.take(code_bytes, axis=0)
        return code_products.T * self.scales + (unit_queries @ self.centroid)[:, None]

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        # Sum the dimensions in a fixed order so that identical vectors get exactly the same score in any shard.
        scores = np.zeros(vector_idx.shape)
        for query_values, vector_values in zip(queries.T, self.vectors.T):
            scores += query_values[query_idx] * vector_values[vector_idx]
        return scores

    def candidates(
        self, queries: pa.Table, k: int, confidence: float, skip_self: bool
    ) -> np.ndarray:
        """Return a mask of the query-vector pairs whose upper bound reaches the query's ``floor`` threshold.

        A null threshold is initialized to the lowest exact score among the query's top ``k`` estimates.
        """
        query_vectors = _to_matrix(queries)
        thresholds = queries["floor"].fill_null(-np.inf).to_numpy().copy()
        unit_queries, norms = _normalize_vectors(query_vectors)
        is_eligible = (queries["vec_id"].to_numpy()[:, None] != self.ids) | (
            not skip_self
        )
        estimates = np.where(is_eligible, self.estimates(unit_queries), -np.inf)
        unset_idx = np.flatnonzero(np.isneginf(thresholds) & (len(self.ids) > k))
        top_k_idx = np.argpartition(
            estimates[unset_idx], -min(k, len(self.ids)), axis=1
        )[:, -k:]
        thresholds[unset_idx] = self._exact(
            query_vectors, unset_idx[:, None], top_k_idx
        ).min(axis=1)
        error_bounds = confidence * self.margins + _ROUNDING_TOLERANCE * np.linalg.norm(
            self.centroid
        )
        is_candidate = is_eligible & (
            estimates + error_bounds >= (thresholds / norms)[:, None]
        )
        is_candidate[unset_idx[:, None], top_k_idx] = True
        return is_candidate

    def nearest(
        self, queries: pa.Table, k: int, confidence: float, skip_self: bool
    ) -> pa.Table:
        """Return each query's top ``k`` ``candidates`` by exact score, excluding those below its input ``floor``."""
        query_idx, vector_idx = np.nonzero(
            self.candidates(queries, k, confidence, skip_self)
        )
        scores = self._exact(_to_matrix(queries), query_idx, vector_idx)
        selected = np.flatnonzero(
            scores >= queries["floor"].fill_null(-np.inf).to_numpy()[query_idx]
        )
        selected = selected[np.lexsort((-scores[selected], query_idx[selected]))]
        selected = selected[
            arrays.concat_ranges(0, arrays.find_runs(query_idx[selected])[1]) < k
        ]
        query_ids = queries["vec_id"].take(query_idx[selected])
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[vector_idx[selected]],
                "score": scores[selected],
            }
        )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    skip_self: bool = False,
    block_numbers: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``score`` is the exact inner product in double precision, and ties go to the smaller ``vec_id``.
    ``skip_self`` excludes the vector with the same id as the query. The driver holds one query block at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    rotation = index.rotation
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )

    def scan_shards(
        block: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            Shard(batch.slice(row, 1), rotation)
            for batch in batches
            for row in range(len(batch))
        ):
            batch_size = (
                _ESTIMATES_PER_BATCH // max(len(shard.ids), _CODES_PER_BATCH) + 1
            )
            for start in range(0, len(block.value), batch_size):
                yield from shard.nearest(
                    block.value[start : start + batch_size], k, confidence, skip_self
                ).to_batches()

    def search_block(block: DataFrame, dimension: int, results_path: str) -> None:
        top_k = create_literal_df(spark, [], _RANKED_SCHEMA)
        with workspace(spark) as wave_workspace:
            for wave in range(index.waves.get(dimension, 0)):
                thresholds = (
                    top_k.filter(F.col("rank") == k)
                    .select("query_id", "score")
                    .toDF("vec_id", "floor")
                )
                broadcast_block = spark.sparkContext.broadcast(
                    block.join(thresholds, "vec_id", "left").toArrow().combine_chunks()
                )
                shards = index.shards.filter(
                    (F.col("wave") == wave) & (F.col("dimension") == dimension)
                )
                matches = shards.mapInArrow(
                    partial(scan_shards, broadcast_block), _MATCH_SCHEMA
                ).unionByName(top_k.drop("rank"))
                top_k = wave_workspace.stage(
                    matches.select("query_id", rank, "vec_id", "score").filter(
                        F.col("rank") <= k
                    )
                )
                broadcast_block.destroy()
            top_k.write.parquet(results_path, mode="append")

    blocks, block_counts = _partition_vectors(queries, block_numbers, "block")
    with workspace(spark) as search_workspace:
        blocks, results_path = (
            stage(blocks, partition_by="block"),
            f"{search_workspace.folder}/results",
        )
        create_literal_df(spark, [], _RANKED_SCHEMA).write.parquet(results_path)
        for dimension, num_blocks in block_counts.collect():
            for block_id in range(num_blocks):
                block = blocks.filter(
                    (F.col("block") == block_id) & (F.col("dimension") == dimension)
                )
                search_block(
                    block.select("vec_id", "embedding"), dimension, results_path
                )
        return stage(read_parquet(spark, results_path, _RANKED_SCHEMA))
