"""Select the suffixes that must be sorted to find every substring shared by two documents.

Sorting all suffixes would shuffle fifty times the corpus size. Most cannot match another document,
and a few overlapping suffixes are enough to verify a long match. A *window* is the first ``length``
bytes of a suffix, and its *anchor* is its minimizer: the lowest hash among its substrings of about
half that length (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
A document's *variant* of an anchor is the content of its segments with that anchor, each including
the following byte.

* An anchor that occurs in only one document needs no suffixes.
* A variant shared by several documents needs the first window of each segment. That window overlaps
  the next segment, whose first window is also shared, so together they cover the match.
* An anchor with several variants marks a match boundary, and the earliest document of each
  variant needs all its windows.

Hashes are only used to select suffixes; the sort compares the actual bytes. Anchor collisions only
add extra suffixes. Variants of the same anchor are distinguished by a 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vereda.llm import arrays, parcels
from vereda.llm.parcels import ShuffleConfig, ShuffleStage
from vereda.llm.text_blocks import TextBlock, map_blocks
from vereda.storage.scratch import Workspace

EXCERPT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, text binary, chosen binary"
)

_NO_WINDOW, _FIRST_WINDOWS, _ALL_WINDOWS = range(3)
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<i4"), ("variant", "<u8"), ("doc_id", "<i8"), ("need", "u1")]
)
# An occurrence carries its destination bucket until the last shuffle stage.
_ROUTED_OCCURRENCE_DTYPE = np.dtype(
    [("sighting", _OCCURRENCE_DTYPE), ("bucket", "<i4")]
)
_SELECTION_DTYPE = np.dtype([("anchor", "<i4"), ("doc_id", "<i8"), ("need", "u1")])


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position. ``width`` must be a multiple of eight."""
    chunk_hashes = arrays.mix64(arrays.octets(data))
    count = len(data) - width + 1
    hashes = chunk_hashes[:count].copy()
    for lag in range(8, width, 8):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += chunk_hashes[lag : lag + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        lag = min(covered, width - covered)
        values = np.minimum(values[:-lag], values[lag:])
        covered = covered + lag
    return values


class _Segments:
    """The segments of a block, with their ``row``, ``start`` in the block, number of ``windows`` and ``anchor``."""

    def __init__(self, block: TextBlock, length: int):
        self.length = length
        self.width = 8 * (length // 16)
        self.hashes = _substring_hashes(np.pad(block.data, (0, length)), self.width)
        max_windows = length - self.width + 1
        minimizers = _sliding_minimum(self.hashes, max_windows)
        window_stops = np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1])
        is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
        is_boundary[block.offsets] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = block.row_at(boundaries[:-1])
        # Repetitive text yields long runs of one anchor. Split them so that first windows still overlap.
        segment_counts = np.where(
            boundaries[:-1] < window_stops[rows],
            (np.diff(boundaries) + max_windows - 1) // max_windows,
            0,
        )
        self.row = np.repeat(rows, segment_counts)
        self.start = np.repeat(
            boundaries[:-1], segment_counts
        ) + max_windows * arrays.concat_ranges(0, segment_counts)
        self.windows = np.minimum(
            np.repeat(boundaries[1:], segment_counts) - self.start, max_windows
        )
        self.ends_text = self.start + self.windows == window_stops[self.row]
        self.anchor = arrays.mix64(minimizers[self.start])

    def spellings(self) -> np.ndarray:
        """Hash each segment's bytes together with the following byte, or an end-of-text flag."""
        last_start = (
            self.start + self.windows + self.length - self.width - self.ends_text
        )
        content_hashes = (2 * self.windows + self.ends_text).astype(np.uint64)
        for lag in range(0, 2 * self.length - self.width + 1, self.width):
            content_hashes = arrays.mix64(
                content_hashes + self.hashes[np.minimum(self.start + lag, last_start)]
            )
        return content_hashes


def _compare_variants(occurrences: np.ndarray) -> np.ndarray:
    """Compare the variants of each anchor and increase the occurrences' ``need`` level in place.

    Returns the indices of occurrences that are redundant for other tasks: all except the earliest
    occurrence of each of an anchor's first two variants.
    """
    rows = arrays.find_duplicate_rows(occurrences["anchor"])
    rows = rows[
        np.lexsort(
            [occurrences[field][rows] for field in ("doc_id", "variant", "anchor")]
        )
    ]
    anchor, variant, doc_id, current_level = (
        occurrences[field][rows] for field in _OCCURRENCE_DTYPE.names
    )
    run_starts, run_lengths = arrays.find_runs(anchor, variant)
    _, variant_counts = arrays.find_runs(anchor[run_starts])
    at_boundary = np.repeat(
        np.repeat(variant_counts > 1, variant_counts), run_lengths
    ) & (doc_id == np.repeat(doc_id[run_starts], run_lengths))
    required_level = np.select(
        [at_boundary, np.repeat(run_lengths > 1, run_lengths)],
        [_ALL_WINDOWS, _FIRST_WINDOWS],
        _NO_WINDOW,
    )
    occurrences["need"][rows] = np.maximum(current_level, required_level)
    return np.delete(rows, run_starts[arrays.concat_ranges(0, variant_counts) < 2])


def _route_occurrences(
    occurrences: np.ndarray, bucket: np.ndarray, hop: ShuffleStage, sender_id: int
) -> pa.RecordBatch:
    records = (
        occurrences
        if hop.is_last
        else parcels.make_records(_ROUTED_OCCURRENCE_DTYPE, occurrences, bucket)
    )
    return parcels.pack(records, hop.stops(bucket, sender_id))


def _send_occurrences(
    length: int, buckets: int, hop: ShuffleStage, block: TextBlock
) -> Iterator[pa.RecordBatch]:
    """Emit one occurrence per document and anchor. At most two per anchor go to its bucket; the rest are salted."""
    segments = _Segments(block, length)
    order = np.argsort(segments.anchor, kind="stable")
    starts, counts = arrays.find_runs(segments.anchor[order], segments.row[order])
    variant = arrays.row_sums(
        segments.spellings()[order], arrays.lengths_to_offsets(counts), np.uint64
    )
    anchor = segments.anchor[order[starts]]
    doc_id = block.rows["doc_id"].to_numpy()[segments.row[order[starts]]]
    # Anchors are keyed by their collision-free rank within the block, and by their low 32 bits within a bucket.
    occurrences = parcels.make_records(
        _OCCURRENCE_DTYPE,
        arrays.lengths_to_row_indices(arrays.find_runs(anchor)[1]),
        variant,
        doc_id,
        _NO_WINDOW,
    )
    salted_rows = _compare_variants(occurrences)
    occurrences["anchor"] = anchor.astype(np.int32)
    anchor[salted_rows] ^= arrays.mix64(doc_id[salted_rows])
    yield _route_occurrences(
        occurrences,
        parcels.bucket_of(anchor, buckets),
        hop,
        parcels.get_sender_id(block),
    )


def _relay_occurrences(hop: ShuffleStage, relay: pa.Table) -> pa.Table:
    """Forward at most two occurrences per anchor to its bucket, and route the rest to the bucket with the relay's id."""
    received = parcels.unpack(relay["records"], _ROUTED_OCCURRENCE_DTYPE)
    relay_id = parcels.get_destination_id(relay)
    occurrences = received["sighting"].copy()
    bucket = received["bucket"].copy()
    anchor = received["sighting"]["anchor"]
    _, occurrences["anchor"] = np.unique(
        bucket.astype(np.int64) << 32 | anchor.astype(np.uint32), return_inverse=True
    )
    bucket[_compare_variants(occurrences)] = relay_id
    occurrences["anchor"] = anchor
    return pa.table(_route_occurrences(occurrences, bucket, hop, relay_id))


def _select_bucket_anchors(buckets: int, bucket: pa.Table) -> pa.Table:
    occurrences = parcels.unpack(bucket["records"], _OCCURRENCE_DTYPE).copy()
    _compare_variants(occurrences)
    selected_rows = np.flatnonzero(occurrences["need"])
    selections = parcels.make_records(
        _SELECTION_DTYPE,
        *(occurrences[field][selected_rows] for field in _SELECTION_DTYPE.names)
    )
    return pa.table(parcels.pack_by_document(selections, buckets))


def _group_selections_by_document(bucket: pa.Table) -> pa.Table:
    selections = parcels.unpack(bucket["records"], _SELECTION_DTYPE)
    selections = selections.take(np.argsort(selections["doc_id"]))
    starts, counts = arrays.find_runs(selections["doc_id"])

    def collect_anchors(level: int) -> pa.Array:
        mask = selections["need"] == level
        return arrays.list_column(
            selections["anchor"][mask],
            arrays.lengths_to_offsets(mask)[arrays.lengths_to_offsets(counts)],
        )

    anchor_columns = {
        "first_windows": collect_anchors(_FIRST_WINDOWS),
        "all_windows": collect_anchors(_ALL_WINDOWS),
    }
    return pa.table({"doc_id": selections["doc_id"][starts], **anchor_columns})


def _extract_excerpts(length: int, block: TextBlock) -> Iterator[pa.RecordBatch]:
    segments = _Segments(block, length)

    def has_anchor_in(column: str) -> np.ndarray:
        anchors, offsets = arrays.get_values_and_offsets(block.rows[column])
        sorted_keys = np.sort(
            arrays.lengths_to_row_indices(np.diff(offsets)) << 32
            | anchors.astype(np.uint32)
        )
        return arrays.contains(
            sorted_keys, segments.row << 32 | segments.anchor.astype(np.uint32)
        )

    needs_first = has_anchor_in("first_windows")
    needs_all = has_anchor_in("all_windows")
    suffix_mask = np.zeros(len(block.data), np.uint8)
    suffix_mask[segments.start[needs_first]] = 1
    # No later segment covers the end of a text, so select its last window too.
    suffix_mask[
        (segments.start + segments.windows - 1)[needs_first & segments.ends_text]
    ] = 1
    suffix_mask[
        arrays.concat_ranges(segments.start[needs_all], segments.windows[needs_all])
    ] = 1

    positions = np.flatnonzero(suffix_mask)
    rows = block.row_at(positions)
    run_starts, run_lengths = arrays.find_runs(
        rows, np.cumsum(np.diff(positions, prepend=0) > length)
    )
    starts = positions[run_starts]
    rows = rows[run_starts]
    sizes = positions[run_starts + run_lengths - 1] + length - starts
    byte_indices = arrays.concat_ranges(starts, sizes)
    offsets = arrays.lengths_to_offsets(sizes)
    yield pa.record_batch(
        {
            "doc_id": block.rows["doc_id"].take(rows),
            "text_hash": block.rows["text_hash"].take(rows),
            "start": (starts - block.offsets[rows]).astype(np.int32),
            "text": arrays.binary_column(block.data[byte_indices], offsets),
            "chosen": arrays.binary_column(suffix_mask[byte_indices], offsets),
        }
    )


def select_suffixes(
    corpus: DataFrame,
    length: int,
    buckets: int,
    shuffle_config: ShuffleConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the text excerpts that contain a selected window, as ``EXCERPT_SCHEMA`` rows.

    ``start`` is the excerpt's offset in its document. ``chosen`` is a per-byte mask that is 1 where a
    selected suffix begins. Texts with the same id share their selections, which only adds extra suffixes.
    """
    first_hop, *remaining_hops = shuffle_config.hops(buckets)
    numbered_df = parcels.with_row_numbers(parcels.sort_partitions(corpus))
    packed_df = map_blocks(
        numbered_df,
        partial(_send_occurrences, length, buckets, first_hop),
        parcels.PARCEL_SCHEMA,
        shuffle_config.block_bytes,
    )
    grouped_occurrences = parcels.route_to_buckets(
        packed_df, buckets, remaining_hops, _relay_occurrences
    )
    selections_df = grouped_occurrences.applyInArrow(
        lambda bucket: _select_bucket_anchors(buckets, bucket), parcels.PARCEL_SCHEMA
    )
    selections_schema = (
        "doc_id bigint, first_windows array<int>, all_windows array<int>"
    )
    selections_df = workspace.stage(
        selections_df.groupBy("bucket").applyInArrow(
            _group_selections_by_document, selections_schema
        )
    )
    return map_blocks(
        corpus.join(selections_df, "doc_id"),
        partial(_extract_excerpts, length),
        EXCERPT_SCHEMA,
        shuffle_config.block_bytes,
    )
