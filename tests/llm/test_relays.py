"""Skew tests: a passage shared by every document must not overload any partition as the block count grows."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import prose
from vereda.llm import (
    arrays,
    parcels,
    shingle_sets,
    string_merge,
    suffix_dedup,
    suffix_selection,
)
from vereda.llm.parcels import ShuffleConfig
from vereda.llm.text_blocks import TextBlock

FAN_OUT = 4
PASSAGE = prose(random.Random(1), 12).encode()


def make_passage_block(doc_id):
    row = {
        "doc_id": doc_id,
        "text_hash": doc_id,
        "row": doc_id,
        "start": 0,
        "text": PASSAGE,
    }
    return TextBlock(
        pa.RecordBatch.from_pylist(
            [{**row, "chosen": b"\1".ljust(len(PASSAGE), b"\0")}]
        )
    )


def postings(buckets):
    def get_keys(group, hop):
        return parcels.unpack(
            shingle_sets._split_metadata(group)[1]["records"],
            shingle_sets._POSTING_DTYPE,
        )["shingle"]

    return (
        partial(shingle_sets._send_postings, 5, buckets),
        partial(shingle_sets._forward_requests, buckets),
        get_keys,
    )


def sightings(buckets):
    def get_keys(group, hop):
        if hop.is_last:
            return parcels.unpack(group["records"], suffix_selection._OCCURRENCE_DTYPE)[
                "anchor"
            ]
        return parcels.unpack(
            group["records"], suffix_selection._ROUTED_OCCURRENCE_DTYPE
        )["sighting"]["anchor"]

    return (
        partial(suffix_selection._send_occurrences, 50, buckets),
        suffix_selection._relay_occurrences,
        get_keys,
    )


def suffixes(buckets):
    def get_keys(group, hop):
        return string_merge.sort_keys(
            suffix_dedup._merge_sorted_runs(50, group.drop_null())[0]
        )

    ranges = suffix_dedup._KeyRanges(np.array([], "S50"), parts=buckets, waves=1)

    def send(hop, block):
        return suffix_dedup._send_runs(50, 100, ranges, hop, 0, block)

    return send, partial(suffix_dedup._relay_runs, 50, ranges), get_keys


def max_partition_records(exchange, num_blocks, fan_out):
    """Return the maximum records per key in any intermediate or final partition, using one bucket per block."""
    (send, relay, get_keys), groups, max_records = exchange(num_blocks), [], 0
    for hop in ShuffleConfig(fan_out=fan_out).hops(num_blocks):
        if groups:
            shuffled = pa.concat_tables(relay(hop, group) for group in groups)
        else:
            shuffled = pa.Table.from_batches(
                batch
                for i in range(num_blocks)
                for batch in send(hop, make_passage_block(i))
            )
        shuffled = shuffled.sort_by("bucket")
        groups = [
            shuffled.slice(start, length)
            for start, length in zip(*arrays.find_runs(shuffled["bucket"].to_numpy()))
        ]
        max_records = max(
            max_records,
            *(
                count
                for group in groups
                for count in Counter(get_keys(group, hop).tolist()).values()
            )
        )
    return max_records


@pytest.mark.parametrize("exchange", [postings, sightings, suffixes])
def test_records_per_key_scale_with_hop_count_not_block_count(exchange):
    assert max_partition_records(exchange, 64, fan_out=64) == 64
    for num_blocks, num_hops in [(64, 3), (1000, 5)]:
        assert (
            max_partition_records(exchange, num_blocks, FAN_OUT)
            <= (num_hops + 1) * FAN_OUT
        )


@pytest.mark.parametrize("buckets", [1, 4, 5, 16, 17, 100])
def test_routing_reaches_every_bucket_within_fan_out_limit(buckets):
    for sender in (0, 7, 2**64 - 1):
        targets_by_node = {sender: np.arange(buckets, dtype=np.int32)}
        for hop in ShuffleConfig(fan_out=FAN_OUT).hops(buckets):
            routes = [
                (targets, hop.stops(targets, node))
                for node, targets in targets_by_node.items()
            ]
            assert all(len(set(next_nodes)) <= FAN_OUT for _, next_nodes in routes)
            targets_by_node = {
                node: targets[next_nodes == node]
                for targets, next_nodes in routes
                for node in set(next_nodes.tolist())
            }
        assert {
            node: targets.tolist() for node, targets in targets_by_node.items()
        } == {node: [node] for node in range(buckets)}


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="two stops"):
        ShuffleConfig(fan_out=1).hops(8)
