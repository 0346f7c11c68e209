import json
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from vereda.llm import bpe
from vereda.llm.bpe_automaton import MergeAutomaton
from vereda.llm.text_blocks import TextBlock

FRAGMENTS = [
    *"ab stmdrevl'’1²é日😀.!<|>\n\t\r\x00\x1c\x85\xa0 ́",
    "'s",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], bpe.DEFAULT_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def encode_with_library(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def encode_with_vocabulary(vocabulary, texts):
    return vocabulary.encode(
        TextBlock(pa.record_batch({"text": pa.array(texts, pa.string())}))
    ).to_pylist()


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_applying_merges_in_order(seed):
    rng = random.Random(seed)
    labels = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_ids = list(b"ab")
    while len(merges) < 7:
        left, right = rng.choices(candidate_ids, k=2)
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            candidate_ids.append(len(labels))
            labels.append(labels[left] + labels[right])

    def apply_merges(word):
        text = word.decode()
        for left, right, token in merges:
            text = text.replace(chr(left) + chr(right), chr(token))
        return list(map(ord, text))

    automaton = MergeAutomaton(labels, merges)
    for ids in product(candidate_ids, repeat=3):
        word = b"".join(labels[token] for token in ids)
        assert automaton.accepts(ids) == (list(ids) == apply_merges(word))
    words = [bytes(word) for word in product(b"ab", repeat=10)]
    ids, offsets = automaton.encode(
        np.frombuffer(b"".join(words), np.uint8), np.arange(len(words) + 1) * 10
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(apply_merges, words)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_tokenizers_library(vocabulary, library, texts):
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


def test_encode_handles_boundary_cases_and_concatenated_tokens(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    texts += [
        b"".join(rng.choices(vocabulary.labels, k=4))
        .replace(b" ", b"")
        .decode(errors="ignore")
        for _ in texts
    ]
    texts += [label.decode(errors="ignore") for label in vocabulary.labels] + [
        "<|endof",
        "text|>",
    ]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


def test_edge_case_and_long_texts_round_trip_and_preserve_columns(
    spark, vocabulary, library
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        prose(rng, 100_000),
        "".join(rng.choices("abcdé", k=50_000)),
        " " * 9001,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, *[7] * (len(texts) - 1)], decoded=texts)
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == [*docs_df.columns, "token_ids"]
    rows = result_df.collect()
    assert [row.token_ids for row in rows] == encode_with_library(library, texts)
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    round_trip_rows = bpe.round_trip(docs_df, vocabulary).collect()
    assert round_trip_rows == [
        (row.doc_id, row.token_ids, row.decoded, True) for row in rows
    ]


def test_decode_matches_tokenizers_library(spark, vocabulary, library):
    rng = random.Random(3)
    sequences = [
        rng.choices([*range(400), 50256, 60000], k=rng.randint(0, 9))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "token_ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path):
    with open(tokenizer_file, "rb") as file:
        (tmp_path / "other.json").write_text(
            json.dumps(json.load(file) | {"normalizer": {"type": "Lowercase"}})
        )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary.load(str(tmp_path / "other.json"))
