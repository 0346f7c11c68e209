"""Deduplicate substrings across documents with a distributed suffix sort, keeping the earliest document's copy.

This uses the distributed string merge sort of Bingmann, Sanders and Schimek
("Communication-efficient string sorting", 2020), with suffixes truncated to the minimum match length:

1. ``suffix_selection`` filters out suffixes that cannot affect the result.
2. The remaining suffixes are sampled to choose the splitters for range partitioning.
3. Each task sorts its suffixes into runs, partitions them at the splitters and sends them front-coded.
   Among equal suffixes, only the earliest document's are sent. Intermediate relays, if any, merge and
   deduplicate their runs in the same way, so that a very common passage cannot skew a range.
4. Each range merges its runs with loser trees. The longest common prefix (LCP) array from the merge
   identifies equal suffixes, and all but those of the earliest document are duplicates.

The more duplication a corpus has, the more suffixes there are to sort. Steps 3 and 4 therefore run in
waves, each on one hash partition of the suffixes, so that disk usage depends only on corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays, parcels, string_merge
from vereda.llm.parcels import ShuffleConfig, ShuffleStage
from vereda.llm.suffix_selection import select_suffixes
from vereda.llm.text_blocks import TextBlock, map_blocks, text_bytes
from vereda.operators.frames import union_all
from vereda.operators.joins import lookup_join
from vereda.storage.scratch import stage, workspace

MIN_LENGTH = 50
# Bounds the sample, and the splitters sent to every task, regardless of corpus size.
MAX_SAMPLE = 1 << 18
_SAMPLES_PER_RANGE = 64
# ``ShuffleConfig.bucket_bytes`` is divided by this to get the number of suffixes per bucket.
_BYTES_PER_SUFFIX = 32
# Maximum size of a wave's suffixes as a multiple of the corpus size, before front coding and compression.
_WAVE_TO_CORPUS = 2

_SPAN = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
# Each row is a sorted run or, if ``shared`` is null, spans that the sender already identified as duplicates.
_RUN = "bucket int, records binary, shared binary, tails binary"
_SPANS = "doc_id bigint, text_hash bigint, spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _KeyRanges:
    """Range partitioner shared by all ``waves``. If there are too few splitters, each range is hashed into ``parts``."""

    splitters: np.ndarray
    parts: int
    waves: int

    @property
    def buckets(self) -> int:
        return (len(self.splitters) + 1) * self.parts

    def bucket_of(self, strings: np.ndarray) -> np.ndarray:
        trailing_bytes = np.ascontiguousarray(strings[:, -8:]).view("<u8").ravel()
        part = parcels.bucket_of(arrays.mix64(trailing_bytes), self.parts)
        return (
            np.searchsorted(self.splitters, string_merge.sort_keys(strings))
            * self.parts
            + part
        ).astype(np.int32)

    def wave_of(self, trailing_bytes: np.ndarray) -> np.ndarray:
        return arrays.mix64(trailing_bytes) % self.waves


def _selected_positions(excerpts: TextBlock) -> np.ndarray:
    return np.flatnonzero(arrays.get_bytes_and_offsets(excerpts.rows["chosen"])[0])


def _compute_key_ranges(
    excerpts: DataFrame, length: int, suffixes_per_bucket: int, suffixes_per_wave: int
) -> _KeyRanges:
    selected_count = F.octet_length(
        F.replace(F.col("chosen").cast("string"), F.lit("\0"))
    )
    num_suffixes = excerpts.agg(F.sum(selected_count)).first()[0] or 0
    num_waves = num_suffixes // suffixes_per_wave + 1
    buckets = max(
        num_suffixes // num_waves // suffixes_per_bucket + 1,
        excerpts.sparkSession.sparkContext.defaultParallelism,
    )
    num_ranges = min(buckets, MAX_SAMPLE // _SAMPLES_PER_RANGE)
    sample_interval = num_suffixes // (num_ranges * _SAMPLES_PER_RANGE) + 1

    def sample_suffixes(block: TextBlock) -> Iterator[pa.RecordBatch]:
        positions = _selected_positions(block)
        hashes = arrays.mix64(
            arrays.mix64(block.rows["doc_id"].to_numpy()[:1])
            + positions.astype(np.uint64)
        )
        strings = [
            block.data[position : position + length].tobytes()
            for position in positions[hashes % sample_interval == 0]
        ]
        yield pa.record_batch({"suffix": pa.array(strings, pa.binary())})

    sample = np.unique(
        parcels.unpack(
            map_blocks(excerpts, sample_suffixes, "suffix binary").toArrow()["suffix"],
            f"S{length}",
        )
    )
    splitters = (
        sample[np.arange(1, num_ranges) * len(sample) // num_ranges]
        if len(sample)
        else sample
    )
    return _KeyRanges(splitters, -(-buckets // num_ranges), num_waves)


def _is_repeat(spans: np.ndarray, equals_previous: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted suffixes that also occur in a document with a smaller id."""
    run_starts, counts = arrays.find_runs(np.cumsum(~equals_previous))
    return spans["doc_id"] > np.repeat(
        np.minimum.reduceat(spans["doc_id"], run_starts), counts
    )


def _merge_intervals(
    spans: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, pre-sorted by group and start. Also return each result's first input index."""
    starts = group_ids.astype(np.int64) << 32 | spans["start"]
    max_stops = np.maximum.accumulate(starts + spans["size"])
    first_indices = np.flatnonzero(starts > np.append(-1, max_stops[:-1]))
    merged = spans.take(first_indices)
    merged["size"] = (
        np.maximum.reduceat(max_stops, first_indices) - starts[first_indices]
    )
    return merged, first_indices


def _partition_run(
    strings: np.ndarray,
    spans: np.ndarray,
    equals_previous: np.ndarray,
    ranges: _KeyRanges,
    hop: ShuffleStage,
    sender_id: int,
) -> Iterator[pa.RecordBatch]:
    """Partition sorted suffixes, emitting duplicates as spans and the rest as one front-coded run per destination."""
    length = strings.shape[1]
    is_duplicate = _is_repeat(spans, equals_previous)
    duplicates = parcels.pack_by_document(spans.compress(is_duplicate), ranges.buckets)
    nulls = pa.nulls(len(duplicates), pa.binary())
    yield duplicates.append_column("shared", nulls).append_column("tails", nulls)

    spans = spans.compress(~is_duplicate)
    copy_ids = np.cumsum(np.diff(spans["start"], prepend=0) < 0)
    _, group_sizes = arrays.find_runs(
        np.cumsum(~equals_previous)[~is_duplicate], spans["text_hash"], copy_ids
    )
    spans, first_indices = _merge_intervals(
        spans, arrays.lengths_to_row_indices(group_sizes)
    )
    strings = strings.take(np.flatnonzero(~is_duplicate)[first_indices], axis=0)
    destinations = hop.stops(ranges.bucket_of(strings), sender_id)
    order = np.argsort(destinations, kind="stable")
    strings = strings.take(order, axis=0)
    starts, counts = arrays.find_runs(destinations[order])
    lcp = string_merge.compute_lcp_array(strings)
    offsets = arrays.lengths_to_offsets(counts)
    lcp[starts] = 0
    tails = arrays.binary_column(
        string_merge.front_code(strings, lcp),
        arrays.lengths_to_offsets(length - lcp)[offsets],
    )
    runs = parcels.pack(spans, destinations).append_column(
        "shared", arrays.binary_column(lcp, offsets)
    )
    yield runs.append_column("tails", tails)


def _send_runs(
    length: int,
    per_run: int,
    ranges: _KeyRanges,
    hop: ShuffleStage,
    wave: int,
    excerpts: TextBlock,
) -> Iterator[pa.RecordBatch]:
    selected = _selected_positions(excerpts)
    windows = sliding_window_view(excerpts.data, length)
    selected = selected[
        ranges.wave_of(arrays.octets(excerpts.data)[selected + length - 8]) == wave
    ]
    doc_ids, hashes, starts = (
        excerpts.rows[name].to_numpy() for name in ("doc_id", "text_hash", "start")
    )
    shifts = starts - excerpts.offsets[:-1]
    for run_start in range(0, len(selected), per_run):
        positions = selected[run_start : run_start + per_run]
        rows = excerpts.row_at(positions)
        spans = parcels.make_records(
            _SPAN, doc_ids[rows], hashes[rows], positions + shifts[rows], length
        )
        strings = windows[positions]
        order = np.argsort(string_merge.sort_keys(strings), kind="stable")
        strings = strings.take(order, axis=0)
        equals_previous = string_merge.compute_lcp_array(strings) == length
        yield from _partition_run(
            strings,
            spans.take(order),
            equals_previous,
            ranges,
            hop,
            parcels.get_sender_id(excerpts),
        )


def _merge_sorted_runs(
    length: int, runs: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the decoded strings, their sort order, and a mask of those equal to their predecessor in that order."""
    lcp, offsets = arrays.get_bytes_and_offsets(runs["shared"])
    strings = string_merge.front_decode(
        arrays.get_bytes_and_offsets(runs["tails"])[0], lcp, length
    )
    order, lcp = string_merge.merge_runs(strings, lcp, offsets)
    return strings, order, lcp == length


def _relay_runs(
    length: int, ranges: _KeyRanges, hop: ShuffleStage, relay: pa.Table
) -> pa.Table:
    known_duplicates = relay.filter(relay["shared"].is_null())
    runs = relay.drop_null()
    if not len(runs):
        return known_duplicates
    strings, order, equals_previous = _merge_sorted_runs(length, runs)
    spans = parcels.unpack(runs["records"], _SPAN).take(order)
    batches = _partition_run(
        strings.take(order, axis=0),
        spans,
        equals_previous,
        ranges,
        hop,
        parcels.get_destination_id(relay),
    )
    return pa.concat_tables(
        [known_duplicates, pa.Table.from_batches(batches).cast(known_duplicates.schema)]
    )


def _merge_range(length: int, buckets: int, bucket: pa.Table) -> pa.Table:
    known_duplicates = bucket.filter(bucket["shared"].is_null())
    runs = bucket.drop_null()
    _, order, equals_previous = _merge_sorted_runs(length, runs)
    spans = parcels.unpack(runs["records"], _SPAN).take(order)
    duplicates = [
        spans.compress(_is_repeat(spans, equals_previous)),
        parcels.unpack(known_duplicates["records"], _SPAN),
    ]
    return pa.table(parcels.pack_by_document(np.concatenate(duplicates), buckets))


def _group_spans_by_document(bucket: pa.Table) -> pa.Table:
    spans = parcels.unpack(bucket["records"], _SPAN)
    _, doc_indices = np.unique(
        arrays.mix64(spans["doc_id"]).view(np.int64) ^ spans["text_hash"],
        return_inverse=True,
    )
    order = np.argsort(doc_indices << 32 | spans["start"])
    spans, _ = _merge_intervals(spans.take(order), doc_indices[order])
    intervals = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["start"] + spans["size"]], ["start", "stop"]
    )
    run_starts, counts = arrays.find_runs(spans["doc_id"], spans["text_hash"])
    doc_keys = {name: spans[name][run_starts] for name in ("doc_id", "text_hash")}
    return pa.table(
        {
            **doc_keys,
            "spans": arrays.list_column(intervals, arrays.lengths_to_offsets(counts)),
        }
    )


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    grain: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Return ``spans`` (sorted, maximal byte ranges) for each ``doc_id`` and ``text_hash`` with duplicate text.

    A byte of the UTF-8 text is a duplicate if it is part of a substring of ``min_length`` bytes (16 to 255)
    that also occurs in a document with a smaller id. Matches never cross document boundaries, and repeats
    within one document are ignored. Null, empty and short texts therefore have no spans, and rows with a
    null id are skipped. Rows that share an id are evaluated independently and never duplicate each other.
    A task needs memory of about 40 times the size of its longest text.
    """
    if not 16 <= min_length <= 255:
        raise ValueError(f"min_length must be from 16 to 255 bytes, not {min_length}")
    corpus = parcels.select_texts_with_id(docs)
    buckets = grain.buckets(docs.sparkSession, parcels.total_bytes(corpus))
    suffixes_per_bucket = grain.bucket_bytes // _BYTES_PER_SUFFIX
    suffixes_per_wave = (
        _WAVE_TO_CORPUS * buckets * grain.bucket_bytes // (min_length + _SPAN.itemsize)
    )
    with workspace(docs.sparkSession) as scratch:
        excerpts = scratch.stage(
            select_suffixes(corpus, min_length, buckets, grain, scratch)
        )
        ranges = _compute_key_ranges(
            excerpts, min_length, suffixes_per_bucket, suffixes_per_wave
        )
        first_hop, *hops = grain.hops(ranges.buckets)

        def find_wave_duplicates(wave: int) -> DataFrame:
            send_runs = partial(
                _send_runs, min_length, suffixes_per_bucket, ranges, first_hop, wave
            )
            runs = map_blocks(
                parcels.with_row_numbers(excerpts),
                send_runs,
                _RUN,
                4 * grain.block_bytes,
            )
            grouped_runs = parcels.route_to_buckets(
                runs, ranges.buckets, hops, partial(_relay_runs, min_length, ranges)
            )
            return grouped_runs.applyInArrow(
                lambda bucket: _merge_range(min_length, buckets, bucket),
                parcels.PARCEL_SCHEMA,
            )

        duplicates = union_all(
            scratch.stage(find_wave_duplicates(wave)) for wave in range(ranges.waves)
        )
        return stage(
            duplicates.groupBy("bucket").applyInArrow(_group_spans_by_document, _SPANS)
        )


def _character_boundary(position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``bytes``, searching from ``position`` in direction ``step``."""
    candidates = [position + step * distance for distance in range(4)]
    continuation_flags = [
        F.substring("bytes", candidate + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        for candidate in candidates
    ]
    return F.coalesce(
        *(
            F.when(~is_continuation, candidate)
            for is_continuation, candidate in zip(continuation_flags, candidates)
        ),
        position,
    )


def _concat_byte_ranges(starts: Column, stops: Column) -> Column:
    """Concatenate the slices of ``bytes`` from each start to its stop."""
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring("bytes", start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(parts, "")


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    grain: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Return every row of ``docs`` with the spans from ``find_repeated_spans`` removed from ``text``.

    Adds or replaces ``removed_spans`` and ``kept_bytes`` (the exact remaining bytes). If a span splits
    a multi-byte character, the whole character is dropped from ``text`` to keep it valid UTF-8.
    A null text stays null, with no spans and no bytes. Empty input returns an empty DataFrame.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("bigint"),
        text_bytes().alias("bytes"),
    )
    rows = rows.withColumn("text_hash", F.xxhash64("bytes"))
    rows = lookup_join(
        rows, find_repeated_spans(docs, min_length, grain), "doc_id", "text_hash"
    )
    spans = F.coalesce("spans", F.array())
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.octet_length("bytes"))
    aligned_starts = F.transform(starts, lambda start: _character_boundary(start, 1))
    aligned_stops = F.transform(stops, lambda stop: _character_boundary(stop, -1))
    output_columns = {
        "text": F.when(
            F.col("row.text").isNotNull(),
            _concat_byte_ranges(aligned_starts, aligned_stops),
        ),
        "removed_spans": spans,
        "kept_bytes": _concat_byte_ranges(starts, stops).cast("binary"),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
