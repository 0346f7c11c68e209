"""Shuffle-free byte-level BPE encoding and decoding for DataFrames.

The vocabulary is loaded once and broadcast; its size is bounded by the tokenizer file. Each worker compiles it
into a ``MergeAutomaton``. Words are deduplicated within a block, so each distinct word is encoded only once.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vereda.llm import arrays
from vereda.llm.bpe_automaton import MergeAutomaton
from vereda.llm.pre_split import find_word_offsets
from vereda.llm.text_blocks import (
    TextBlock,
    set_default_arrow_batch_size,
    iter_text_blocks,
    text_bytes,
)
from vereda.operators.frames import as_schema

DEFAULT_FILE = "byte_bpe_50k.json"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_IDS_PER_BATCH = 1 << 20

# Vocabulary files store these bytes as the same code point. The rest map, in order, to code points from 256 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE}
_CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def _find_unsupported_settings(config: dict) -> list[str]:
    """Return the tokenizer settings that affect token IDs but are not supported by plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a split that is not byte-level": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", 1),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "added tokens that look at their neighbours": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
        **{option: model.get(option) for option in options},
    }
    return [setting for setting, present in checks.items() if present]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by ID (``labels``), ``merges`` as ID triples by rank, and ``special`` token IDs."""

    labels: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[bytes, int]

    def __post_init__(self):
        known_ids = {
            token_id for token_id, label in enumerate(self.labels) if len(label) == 1
        }
        if len({self.labels[token_id] for token_id in known_ids}) < 256:
            raise ValueError("the vocabulary lacks a token for some byte")
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    f"token {merged} is not made exactly once, from bytes or from earlier merges"
                )
            known_ids.add(merged)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a Hugging Face ``tokenizers`` JSON file. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"pass the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        config = json.loads(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
            ).read_bytes()
        )
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"not a plain byte-level BPE tokenizer; it has {', '.join(unsupported)}"
            )
        token_to_id = config["model"]["vocab"]
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        labels = {token_id: label for label, token_id in special.items()}
        labels |= {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in token_to_id.items()
            if token_id not in labels
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            merges,
            special,
        )

    @cached_property
    def automaton(self) -> MergeAutomaton:
        return MergeAutomaton(self.labels, self.merges)

    @cached_property
    def _label_column(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
        return pa.array([*self.labels, b""], pa.binary())

    def _special_spans(self, block: TextBlock) -> np.ndarray:
        """Return interleaved start and stop offsets of special tokens, taking the longest match at each position."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or b"(?!)"
        )
        offsets = block.offsets.tolist()
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(block.data, *bounds)
        ]
        return np.array(spans, np.int64).ravel()

    def encode(self, block: TextBlock) -> pa.Array:
        """Encode each text in the block as a list of token IDs."""
        spans = self._special_spans(block)
        offsets = find_word_offsets(block.data, np.concatenate([block.offsets, spans]))
        if len(spans):
            inside_special = (
                np.searchsorted(spans, offsets)
                & np.searchsorted(spans, offsets, "right")
                & 1
            )
            offsets = np.union1d(offsets[inside_special == 0], spans)
        words = arrays.binary_column(block.data, offsets).dictionary_encode()
        regular_ids = arrays.list_column(
            *self.automaton.encode(*arrays.get_bytes_and_offsets(words.dictionary))
        )
        special_ids = [
            [self.special[block.data[start:stop].tobytes()]]
            for start, stop in spans.reshape(-1, 2)
        ]
        indices = np.array(words.indices)
        indices[np.searchsorted(offsets, spans[::2])] = len(regular_ids) + np.arange(
            len(special_ids)
        )
        encoded = pa.concat_arrays(
            [regular_ids, pa.array(special_ids, regular_ids.type)]
        ).take(indices)
        return arrays.list_column(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(offsets, block.offsets)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        unknown_id = len(self.labels)
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._label_column.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data, offsets = arrays.get_bytes_and_offsets(token_bytes)
        return arrays.binary_column(
            data,
            offsets[
                arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


# Splits a record batch into chunks and yields each chunk with its output columns.
_BatchFn = Callable[
    [Vocabulary, pa.RecordBatch], Iterator[tuple[pa.RecordBatch, dict[str, pa.Array]]]
]


def _map_rows(
    df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str],
    input_col: Column,
    batch_fn: _BatchFn,
    output_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` to ``input_col`` in small batches and return the ``keep`` columns plus its output columns."""
    # Broadcast a fresh copy so that a cached automaton is not serialized with it.
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(replace(vocabulary))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, columns in batch_fn(broadcast_vocab.value, batch):
                yield pa.record_batch({"kept": chunk["kept"], **columns})

    set_default_arrow_batch_size(df.sparkSession)
    df = df.select(F.struct(*keep).alias("kept"), input_col)
    output_schema = as_schema(output_ddl)
    mapped_df = df.mapInArrow(
        process_batches, StructType([df.schema["kept"], *output_schema])
    )
    row = F.col("kept")
    for name in output_schema.names:
        row = row.withField(
            name, _as_valid_text(F.col(name)) if name == "decoded" else F.col(name)
        )
    return mapped_df.select(row.alias("row")).select("row.*")


def _as_valid_text(column: Column) -> Column:
    return F.make_valid_utf8(column.cast("string"))


def _valid_bytes() -> Column:
    return _as_valid_text(text_bytes()).cast("binary").alias("text")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Tokenize ``text`` without truncation and return the ``keep`` columns with ``token_ids`` added or replaced.

    Special tokens in the text map to their IDs, but none are inserted. Null or empty text yields an empty list.
    Invalid UTF-8 is replaced with U+FFFD. All rows are preserved, including duplicates.
    """

    def encode_batch(vocab: Vocabulary, batch: pa.RecordBatch) -> Iterator[tuple]:
        return (
            (block.rows, {"token_ids": vocab.encode(block)})
            for block in iter_text_blocks([batch])
        )

    return _map_rows(
        docs, vocabulary, keep, _valid_bytes(), encode_batch, "token_ids array<int>"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Decode ``token_ids`` to text and return the ``keep`` columns with ``decoded`` added or replaced.

    Special tokens are included, unknown and null IDs are skipped, and a null list decodes to an empty string.
    If the IDs start or end mid-character, the partial UTF-8 sequence is replaced with U+FFFD.
    """

    def decode_batch(vocab: Vocabulary, batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_slice in arrays.slice_by_budget(
            batch["token_ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        ):
            yield batch[row_slice], {
                "decoded": vocab.decode(batch["token_ids"][row_slice])
            }

    return _map_rows(
        df, vocabulary, keep, F.col("token_ids"), decode_batch, "decoded binary"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one worker, which uses less memory than two, and flag whether each row is ``lossless``."""

    def round_trip_batch(vocab: Vocabulary, batch: pa.RecordBatch) -> Iterator[tuple]:
        for block in iter_text_blocks([batch]):
            decoded = vocab.decode(ids := vocab.encode(block))
            yield block.rows, {
                "token_ids": ids,
                "decoded": decoded,
                "lossless": pc.equal(decoded, block.rows["text"]),
            }

    output_ddl = "token_ids array<int>, decoded binary, lossless boolean"
    return _map_rows(
        docs, vocabulary, keep, _valid_bytes(), round_trip_batch, output_ddl
    )
