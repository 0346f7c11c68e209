"""Build each document's set of word shingles, pruned for a set similarity join.

The texts are read once and never shuffled. Each block sends its per-shingle document counts to the
buckets. Intermediate relays, if any, pre-aggregate the counts so that a hot shingle cannot skew a
bucket, and route the responses back to the senders. The buckets respond only for shingles that occur
in at least two documents. A shingle unique to one document counts towards the set's size but cannot
be in any intersection, so a set with too many unique shingles cannot match any other. This filters
out most documents before candidate pairs are generated.

Shingles are identified by 64-bit hashes.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays, parcels
from vereda.llm.parcels import ShuffleConfig, ShuffleStage
from vereda.llm.text_blocks import TextBlock, map_blocks
from vereda.storage.scratch import Workspace

SHINGLE_SET_SCHEMA = """doc_id bigint, text_hash bigint, size bigint, digest binary, commonness double,
    shared array<bigint>, prefix array<bigint>"""

# ``holder`` is a row index in the block or, if negative, the negated count of rows that contain the shingle.
_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("holder", "<i2")])
# ``level`` is the shingle's log-scaled document frequency.
_RESPONSE_DTYPE = np.dtype([("shingle", "<u8"), ("holder", "<i2"), ("level", "u1")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("text_hash", "<i8"), ("size", "<i8")])
# A row with non-null ``documents`` is block metadata. Its records hold the row indices of postings sent only as counts.
_MESSAGE_SCHEMA = "bucket int, records binary, block bigint, documents binary"


def _extract_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle, row) pairs. A text with fewer than ``width`` words is one shingle."""
    words = block.words
    word_hashes = np.pad(words.hashes(fold_case=True), (0, width))
    window_hashes = np.zeros(len(words), np.uint64)
    for offset in range(width):
        window_hashes *= arrays.GOLDEN_GAMMA
        window_hashes += word_hashes[offset : offset + len(words)] * (
            words.remaining > offset
        )
    is_start = words.remaining >= width
    is_start[words.offsets[:-1][words.counts > 0]] = True
    shingles = arrays.mix64(window_hashes[is_start])
    rows = arrays.lengths_to_row_indices(words.counts)[is_start]
    order = np.argsort(shingles, kind="stable")
    distinct = order[arrays.find_runs(shingles[order], rows[order])[0]]
    return shingles[distinct], rows[distinct]


def _build_requests(
    postings: np.ndarray, destinations: np.ndarray, sender_id: int
) -> pa.RecordBatch:
    """Pack postings into requests, tagged with the id of the block or relay to respond to."""
    requests = parcels.pack(postings, destinations)
    requests = requests.append_column(
        "block", pa.repeat(pa.scalar(sender_id, pa.int64()), len(requests))
    )
    return requests.append_column("documents", pa.nulls(len(requests), pa.binary()))


def _send_postings(
    width: int, buckets: int, hop: ShuffleStage, block: TextBlock
) -> Iterator[pa.RecordBatch]:
    shingles, rows = _extract_shingles(block, width)
    block_id = block.rows["row"][:1]
    run_starts, doc_counts = arrays.find_runs(shingles)
    postings = parcels.make_records(
        _POSTING_DTYPE,
        shingles[run_starts],
        np.where(doc_counts > 1, -doc_counts, rows[run_starts]),
    )
    destinations = hop.stops(
        parcels.bucket_of(shingles[run_starts], buckets), parcels.get_sender_id(block)
    )
    yield _build_requests(postings, destinations, block_id[0].as_py())

    is_aggregated = np.repeat(doc_counts > 1, doc_counts)
    doc_keys = [block.rows[column].to_numpy() for column in ("doc_id", "text_hash")]
    sizes = np.bincount(rows, minlength=len(block))
    yield pa.record_batch(
        {
            "bucket": parcels.bucket_of(arrays.mix64(block_id.to_numpy()), buckets),
            "records": [
                parcels.make_records(
                    _POSTING_DTYPE, shingles[is_aggregated], rows[is_aggregated]
                ).tobytes()
            ],
            "block": block_id,
            "documents": [
                parcels.make_records(_DOCUMENT_DTYPE, *doc_keys, sizes).tobytes()
            ],
        }
    )


def _split_metadata(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["documents"].is_valid()), messages.filter(
        messages["documents"].is_null()
    )


def _document_frequencies(postings: np.ndarray) -> np.ndarray:
    """Return the document frequency of each posting's shingle, summed across blocks."""
    duplicates = arrays.find_duplicate_rows(postings["shingle"])
    doc_freqs = np.maximum(-postings["holder"], 1).astype(np.int64)
    counts = arrays.find_runs(postings["shingle"][duplicates])[1]
    doc_freqs[duplicates] = np.repeat(
        arrays.row_sums(doc_freqs[duplicates], arrays.lengths_to_offsets(counts)),
        counts,
    )
    return doc_freqs


def _build_responses(
    messages: pa.Table,
    find_shared: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Return the metadata rows and non-empty responses. ``find_shared`` gives the shared postings' indices and levels."""
    metadata, requests = _split_metadata(messages)
    data, offsets = arrays.get_bytes_and_offsets(requests["records"])
    postings = data.view(_POSTING_DTYPE)
    shared, levels = find_shared(postings)
    response_records = parcels.make_records(
        _RESPONSE_DTYPE, postings["shingle"][shared], postings["holder"][shared], levels
    )
    records = arrays.binary_column(
        response_records, np.searchsorted(shared, offsets // _POSTING_DTYPE.itemsize)
    )
    responses = requests.set_column(1, "records", records).filter(
        np.diff(arrays.get_bytes_and_offsets(records)[1]) > 0
    )
    return pa.concat_tables([metadata, responses.cast(metadata.schema)])


def _count_bucket_frequencies(bucket: pa.Table) -> pa.Table:
    def find_shared(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_freqs = _document_frequencies(postings)
        shared = np.flatnonzero(doc_freqs > 1)
        return shared, np.ceil(4 * np.log2(doc_freqs[shared]))

    return _build_responses(bucket, find_shared)


def _forward_requests(buckets: int, hop: ShuffleStage, relay: pa.Table) -> pa.Table:
    """Aggregate a relay's requests to one posting per shingle. Counts only order the shingles, so capping them is safe."""
    postings = parcels.unpack(_split_metadata(relay)[1]["records"], _POSTING_DTYPE)
    relay_id = parcels.get_destination_id(relay)
    shingles, first_indices = np.unique(postings["shingle"], return_index=True)
    doc_freqs = np.minimum(
        _document_frequencies(postings)[first_indices],
        np.iinfo(_POSTING_DTYPE["holder"]).max,
    )
    destinations = hop.stops(parcels.bucket_of(shingles, buckets), relay_id)
    return pa.table(
        _build_requests(
            parcels.make_records(_POSTING_DTYPE, shingles, -doc_freqs),
            destinations,
            relay_id,
        )
    )


def _relay_responses(relay: pa.Table) -> pa.Table:
    """Respond to a relay's senders using the responses it received (the messages with a null ``block``)."""
    lookup = parcels.unpack(
        relay.filter(relay["block"].is_null())["records"], _RESPONSE_DTYPE
    )
    lookup = lookup.take(np.argsort(lookup["shingle"]))

    def find_shared(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared = np.flatnonzero(arrays.contains(lookup["shingle"], postings["shingle"]))
        return (
            shared,
            lookup["level"][
                np.searchsorted(lookup["shingle"], postings["shingle"][shared])
            ],
        )

    return _build_responses(relay.filter(relay["block"].is_valid()), find_shared)


def _resolve_requests(
    requests: DataFrame, buckets: int, hops: Sequence[ShuffleStage], scratch: Workspace
) -> DataFrame:
    """Route requests through the remaining ``hops`` and return their responses."""
    if not hops:
        return parcels.group_by_bucket(requests, buckets).applyInArrow(
            _count_bucket_frequencies, _MESSAGE_SCHEMA
        )
    requests = scratch.stage(requests)
    forwarded = parcels.group_by_bucket(requests, buckets).applyInArrow(
        lambda relay: _forward_requests(buckets, hops[0], relay), _MESSAGE_SCHEMA
    )
    routing_columns = {
        "bucket": F.col("block").cast("int"),
        "block": F.lit(None).cast("bigint"),
    }
    responses = _resolve_requests(forwarded, buckets, hops[1:], scratch).withColumns(
        routing_columns
    )
    return parcels.group_by_bucket(
        requests.union(scratch.stage(responses)), buckets
    ).applyInArrow(_relay_responses, _MESSAGE_SCHEMA)


def _assemble_sets(threshold: Fraction, block: pa.Table) -> pa.Table:
    metadata, responses = _split_metadata(block)
    documents = parcels.unpack(metadata["documents"], _DOCUMENT_DTYPE)
    local_postings = parcels.unpack(metadata["records"], _POSTING_DTYPE)
    response_records = parcels.unpack(
        responses.sort_by("bucket")["records"], _RESPONSE_DTYPE
    )
    expanded = response_records.take(
        np.searchsorted(response_records["shingle"], local_postings["shingle"])
    )
    expanded["holder"] = local_postings["holder"]
    postings = np.concatenate(
        [response_records.compress(response_records["holder"] >= 0), expanded]
    )

    sizes = documents["size"].copy()
    shared_counts = np.bincount(postings["holder"], minlength=len(documents))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = (shared_counts >= min_overlap) & (sizes > 0)
    postings = postings.compress(can_match[postings["holder"]])
    postings = postings.take(
        np.lexsort([postings[field] for field in ("shingle", "level", "holder")])
    )
    shared = postings["shingle"].astype(np.int64)
    offsets = arrays.lengths_to_offsets(shared_counts * can_match)
    prefix_lengths = (shared_counts - min_overlap + 1) * can_match

    def compute_digest(row: int) -> bytes:
        salt = documents[row].tobytes() if shared_counts[row] < sizes[row] else b""
        return hashlib.blake2b(
            shared[offsets[row] : offsets[row + 1]], digest_size=16, key=salt
        ).digest()

    return pa.table(
        {
            "doc_id": documents["doc_id"].copy(),
            "text_hash": documents["text_hash"].copy(),
            "size": sizes,
            "digest": pa.array(
                [
                    compute_digest(row) if eligible else None
                    for row, eligible in enumerate(can_match)
                ],
                pa.binary(),
            ),
            "commonness": arrays.row_sums(postings["level"], offsets)
            / np.maximum(sizes, 1),
            "shared": arrays.list_column(shared, offsets),
            "prefix": arrays.list_column(
                shared[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
                arrays.lengths_to_offsets(prefix_lengths),
            ),
        }
    )


def build_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    shuffle_config: ShuffleConfig,
    scratch: Workspace,
) -> DataFrame:
    """Return one ``SHINGLE_SET_SCHEMA`` row for each row of ``docs`` with a non-null id.

    ``size`` is the number of distinct shingles. ``digest`` is equal for identical sets, and null for a
    set that cannot reach the threshold with any other. The remaining sets list their ``shared`` shingles
    in a global rarest-first order, and the ``prefix`` of that list, which must overlap any similar set's.
    """
    corpus = parcels.select_texts_with_id(docs)
    buckets = shuffle_config.buckets(docs.sparkSession, parcels.total_bytes(corpus))
    first_hop, *hops = shuffle_config.hops(buckets)
    rows = parcels.with_row_numbers(parcels.sort_partitions(corpus))
    postings = map_blocks(
        rows,
        partial(_send_postings, width, buckets, first_hop),
        _MESSAGE_SCHEMA,
        shuffle_config.block_bytes,
    )
    responses = _resolve_requests(postings, buckets, hops, scratch)
    return responses.groupBy("block").applyInArrow(
        lambda block: _assemble_sets(threshold, block), SHINGLE_SET_SCHEMA
    )
