"""Generate candidate pairs from an inverted index with block-level skipping.

Given two sets in the same shingle order, their overlap is at most the number of shingles that either
has from their first common shingle onwards (its ``rest``). Each posting list is grouped into blocks of
equal set size, sorted by position. All entries in a block require the same overlap with a probe,
so once an entry's ``rest`` is too small, the remainder of the block is skipped (Wang, Qin, Lin, Zhang
and Chang, "Leveraging set relations in exact set similarity join", 2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.storage.scratch import Workspace

# Longer posting lists are split into parts, and each pair of parts is joined in its own cell.
ENTRIES_PER_PART = 4096
_ENTRIES_PER_BUCKET = 1 << 19
_PAIRS_PER_BATCH = 1 << 20


def probe_cells(entries: pa.Table, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Within each ``cell``, pair each probe with the indexed entries of equal or smaller size that it could match."""
    overlap_num = threshold.numerator
    overlap_den = threshold.numerator + threshold.denominator
    cell = arrays.factorize(entries["cell"].combine_chunks()).astype(np.int64) << 32
    set_id, size, remaining, is_probe = (
        entries[column].to_numpy() for column in ("name", "size", "rest", "is_probe")
    )
    index = np.flatnonzero(~is_probe)
    probes = np.flatnonzero(is_probe)
    index = index[np.lexsort((-remaining[index], (cell | size)[index]))]
    block_starts, block_lengths = arrays.find_runs((cell | size)[index])
    block_keys = (cell | size)[index[block_starts]]
    block_sizes = size[index[block_starts]]
    position_keys = (arrays.lengths_to_row_indices(block_lengths) << 32) - remaining[
        index
    ]

    max_sizes = np.clip(
        remaining[probes] * overlap_den // overlap_num - size[probes], 0, size[probes]
    )
    first_blocks = np.searchsorted(block_keys, cell[probes])
    stop_blocks = np.searchsorted(block_keys, cell[probes] | max_sizes, "right")
    offsets = arrays.lengths_to_offsets(block_lengths)
    for batch in arrays.slice_by_budget(
        offsets[stop_blocks] - offsets[first_blocks], _PAIRS_PER_BATCH
    ):
        block_counts = stop_blocks[batch] - first_blocks[batch]
        probe = np.repeat(probes[batch], block_counts)
        block = arrays.concat_ranges(first_blocks[batch], block_counts)
        min_overlap = -(
            -overlap_num * (size[probe] + block_sizes[block]) // overlap_den
        )
        match_counts = (
            np.searchsorted(position_keys, (block << 32) - min_overlap, "right")
            - block_starts[block]
        )
        left = np.repeat(set_id[probe], match_counts)
        right = set_id[index[arrays.concat_ranges(block_starts[block], match_counts)]]
        pairs = pa.table(
            {"a": np.minimum(left, right), "b": np.maximum(left, right)}
        ).filter(left != right)
        yield from pairs.group_by(["a", "b"], use_threads=False).aggregate(
            []
        ).to_batches()


def find_candidate_pairs(
    entries: DataFrame, threshold: Fraction, entries_per_part: int, scratch: Workspace
) -> DataFrame:
    """Return the distinct pairs of set ids ``a < b`` that pass the positional filter on at least one shingle.

    ``entries`` has one row per prefix shingle, with ``shingle``, ``name`` (the set id), ``size`` and ``rest``.
    Every entry is a probe, but only those that could match a set of equal or larger size are indexed.
    """
    overlap_num = threshold.numerator
    overlap_den = threshold.numerator + threshold.denominator
    is_indexed = F.col("rest") * overlap_den >= 2 * overlap_num * F.col("size")
    entries = scratch.stage(entries)
    posting_counts = entries.groupBy("shingle").agg(
        F.count("*").alias("probes"), F.count_if(is_indexed).alias("indexed")
    )
    posting_counts = scratch.stage(posting_counts.filter("probes > 1 AND indexed > 0"))
    probe_parts = F.ceil(F.col("probes") / entries_per_part)
    index_parts = F.ceil(F.col("indexed") / entries_per_part)
    total_entries = (
        posting_counts.agg(
            F.sum(F.col("probes") * index_parts + F.col("indexed") * probe_parts)
        ).first()[0]
        or 0
    )
    buckets = max(
        total_entries // _ENTRIES_PER_BUCKET + 1,
        entries.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_cell(is_probe: bool, probe_part: Column, index_part: Column) -> Column:
        return F.struct(
            F.lit(is_probe).alias("is_probe"),
            F.xxhash64("shingle", probe_part, index_part).alias("cell"),
        )

    probe_salt, index_salt = (
        F.pmod(F.xxhash64("name"), parts) for parts in (probe_parts, index_parts)
    )
    probe_assignments = F.transform(
        F.sequence(F.lit(0), index_parts - 1),
        lambda part: assign_cell(True, probe_salt, part),
    )
    index_assignments = F.transform(
        F.sequence(F.lit(0), probe_parts - 1),
        lambda part: assign_cell(False, part, index_salt),
    )
    assignments = F.when(
        is_indexed, F.concat(probe_assignments, index_assignments)
    ).otherwise(probe_assignments)
    cells = entries.join(posting_counts, "shingle").select(
        "name", "size", "rest", F.inline(assignments)
    )

    def probe_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from probe_cells(pa.Table.from_batches(batches), threshold)

    grouped = cells.withColumn("bucket", F.pmod("cell", F.lit(buckets))).groupBy(
        "bucket"
    )
    return grouped.applyInArrow(probe_bucket, "a bigint, b bigint").distinct()
