import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    with_copies,
)
from vereda.llm import string_merge, suffix_dedup
from vereda.llm.parcels import ShuffleConfig
from vereda.llm.suffix_dedup import remove_repeats

FINE_GRAIN = ShuffleConfig(block_bytes=2000, bucket_bytes=16000)
RELAY_GRAIN = ShuffleConfig(block_bytes=2000, bucket_bytes=16000, fan_out=3)


def assert_matches_brute_force(spark, texts, min_length=50, grain=ShuffleConfig()):
    deduped_df = remove_repeats(
        documents(spark, list(texts.values()), list(texts)), min_length, grain
    )
    assert collect_by_doc_id(
        deduped_df, "removed_spans", "kept_bytes"
    ) == brute_force.repeats(texts, min_length)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 120), max_size=40),
    st.sampled_from([1, 9, 50]),
    st.integers(0, 1000),
)
def test_front_coded_runs_merge_in_sorted_order_with_correct_lcp_array(
    lengths, width, seed
):
    rng = np.random.default_rng(seed)
    runs = [
        rng.choice(np.uint8([0, 32, 255]), (length, width), p=[0.9, 0.05, 0.05])
        for length in [0, *lengths]
    ]
    runs = [run[np.argsort(string_merge.sort_keys(run))] for run in runs]
    strings = np.vstack(runs)
    lcp = np.concatenate([string_merge.compute_lcp_array(run) for run in runs])
    encoded = string_merge.front_code(strings, lcp)
    assert len(encoded) == strings.size - lcp.sum()
    assert np.array_equal(string_merge.front_decode(encoded, lcp, width), strings)

    order, merged_lcp = string_merge.merge_runs(strings, lcp, np.cumsum([0, *lengths]))
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))
    assert np.array_equal(merged_lcp, string_merge.compute_lcp_array(strings[order]))


@pytest.mark.parametrize(
    ("length", "grain"),
    [
        (50, ShuffleConfig()),
        (50, FINE_GRAIN),
        (16, FINE_GRAIN),
        (131, FINE_GRAIN),
        (50, RELAY_GRAIN),
    ],
)
def test_deduplicates_copies_edits_and_shared_passages(spark, length, grain):
    texts = with_copies(seed=length)
    ids = random.Random(1).sample(range(-(2**40), 2**40), len(texts))
    assert_matches_brute_force(spark, dict(zip(ids, texts)), length, grain)


def test_deduplicates_overlapping_and_periodic_texts_with_subdivided_key_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_SAMPLE", 200)
    rng = random.Random(2)
    parts = [
        ["a" * rng.randint(1, 90), "ab" * rng.randint(1, 40), prose(rng, 9)]
        for _ in range(300)
    ]
    source = "".join(map(rng.choice, parts))
    starts = [rng.randrange(len(source)) for _ in range(600)]
    assert_matches_brute_force(
        spark,
        dict(
            enumerate(source[start : start + rng.randint(45, 140)] for start in starts)
        ),
        grain=FINE_GRAIN,
    )


def test_match_requires_fifty_bytes_in_single_earlier_document(spark):
    text = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=200))
    texts = [text[:100], text[100:], text[:49], text[:50], text[75:125], text[::-1] * 2]
    spans = collect_by_doc_id(remove_repeats(documents(spark, texts)), "removed_spans")
    assert spans == {0: [], 1: [], 2: [], 3: [(0, 50)], 4: [], 5: []}


def test_handles_very_long_texts_and_high_frequency_passage(spark):
    rng = random.Random(4)
    long_text = prose(rng, 200_000)
    passage = prose(rng, 30)
    texts = [
        long_text,
        long_text[:500_000] + "?" + long_text[500_000:],
        "z" * 300_000,
        "z" * 300_001,
    ]
    assert_matches_brute_force(
        spark,
        dict(
            enumerate(
                texts
                + [f"{prose(rng, 5)} {passage} {prose(rng, 5)}" for _ in range(2000)]
            )
        ),
    )


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    shared_text = "0123456789" * 5
    # "é" and "è" share their first UTF-8 byte, so the match ends mid-character.
    texts = [
        f"{shared_text}é",
        f"{shared_text}é",
        f"<{shared_text}è>",
        None,
        shared_text,
    ]
    ids = [1, 1, 2, 3, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids, kept_bytes=[0] * 5))
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_spans"]
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        shared_text,
        f"{shared_text}é",
        f"{shared_text}é",
        "<>",
        None,
    ]
    assert [row.kept_bytes for row in rows[3:]] == [b"<\xa8>", b""]
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("grain", [FINE_GRAIN, RELAY_GRAIN])
def test_rows_with_duplicate_ids_are_processed_independently(spark, grain):
    texts = with_copies(seed=6, originals=20)
    rows = [(i % 12, text) for i, text in enumerate(texts)] * 2
    expected = []
    for doc_id, text in rows[: len(texts)]:
        # The separator never occurs in the texts, so no match can span two documents.
        earlier_text = "\x01".join(
            other_text or ""
            for other_id, other_text in rows[: len(texts)]
            if other_id < doc_id
        )
        expected += [
            (doc_id, brute_force.repeats({0: earlier_text, 1: text}, 50)[1][1])
        ] * 2
    deduped_df = remove_repeats(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        grain=grain,
    )
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "kept_bytes").collect())
    ) == sorted(expected)


def test_deduplicated_text_drops_only_partial_utf8_characters(spark):
    rng = random.Random(5)
    texts = dict(
        enumerate(
            "".join(rng.choices("éèĩ日旦😀😁", k=rng.randint(5, 40)))
            for _ in range(400)
        )
    )
    expected = {}
    for doc_id, (spans, _) in brute_force.repeats(texts, 16).items():
        text_bytes = bytearray(texts[doc_id].encode())
        for start, stop in spans:
            text_bytes[start:stop] = b"\xff" * (stop - start)
        expected[doc_id] = text_bytes.decode(errors="ignore")
    assert (
        collect_by_doc_id(
            remove_repeats(documents(spark, list(texts.values())), 16), "text"
        )
        == expected
        != texts
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(spark, texts):
    assert_matches_brute_force(spark, dict(enumerate(texts)))


def test_rejects_unsupported_match_length(spark):
    with pytest.raises(ValueError, match="16 to 255"):
        remove_repeats(documents(spark, []), 8)
