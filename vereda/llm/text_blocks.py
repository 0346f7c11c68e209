"""Batch whole texts into blocks of about one megabyte for the operators' vectorised code.

A text is never split. One that exceeds the block size gets its own block, so task memory
depends on the longest text rather than on the partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vereda.llm import arrays

BLOCK_BYTES = 1 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Added to the text size of each row. Keeps a block of tiny texts under 2**15 rows.
_ROW_OVERHEAD_BYTES = 64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets it. This does not affect results.

    Each batch has several off-heap copies, so Spark's 64 MB default can quickly exceed an executor's memory limit.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(4 * BLOCK_BYTES))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )


class TextBlock:
    """A batch of rows, with their ``text`` column exposed as one contiguous byte array."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.data, self.offsets = arrays.get_bytes_and_offsets(rows["text"])
        self.sizes = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.sizes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    @cached_property
    def words(self) -> "Words":
        return Words(self)


class Words:
    """The words of a block, tokenized according to ``WORD_PATTERN``."""

    def __init__(self, block: TextBlock):
        is_word_byte = (block.data != 0x20) & (
            (block.data < 0x09) | (block.data > 0x0D)
        )
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = block.offsets[:-1][block.sizes > 0]
        is_word_start[text_starts] = is_word_byte[text_starts]
        self.starts = np.flatnonzero(is_word_start)
        self.letters = block.data[is_word_byte]
        self.letter_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(self.letters)
        )
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each whole word. ``fold_case`` lowercases ASCII letters first."""
        word_bytes = self.letters
        lengths = np.diff(self.letter_offsets)
        if fold_case:
            word_bytes = word_bytes + (
                (word_bytes >= ord("A")) & (word_bytes <= ord("Z"))
            ) * np.uint8(32)
        chunk_counts = (lengths + 7) >> 3
        remaining_bytes = np.repeat(lengths, chunk_counts) - 8 * arrays.concat_ranges(
            0, chunk_counts
        )
        values = arrays.octets(word_bytes)[
            np.repeat(self.letter_offsets[1:], chunk_counts) - remaining_bytes
        ]
        values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        values += remaining_bytes.astype(np.uint64) * arrays.GOLDEN_GAMMA
        return arrays.row_sums(
            arrays.mix64(values), arrays.lengths_to_offsets(chunk_counts), np.uint64
        )

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        word_ids = arrays.factorize(
            arrays.binary_column(self.letters, self.letter_offsets)
        )
        ngram_starts = np.flatnonzero(self.remaining >= ngram_size)
        key_columns = [
            arrays.lengths_to_row_indices(self.counts)[ngram_starts],
            *(word_ids[ngram_starts + lag] for lag in range(ngram_size)),
        ]
        keys = np.stack(key_columns, axis=1, dtype=np.int32).ravel()
        ngram_ids = arrays.factorize(
            arrays.binary_column(
                keys, np.arange(len(ngram_starts) + 1) * len(key_columns)
            )
        )
        ngram_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered = np.zeros(len(self), bool)
        for lag in range(ngram_size):
            covered[ngram_starts + lag] = True
        return covered


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    for batch in batches:
        sizes = np.diff(arrays.get_bytes_and_offsets(batch["text"])[1])
        for row_slice in arrays.slice_by_budget(
            sizes + _ROW_OVERHEAD_BYTES, block_bytes
        ):
            yield TextBlock(batch[row_slice])


def map_blocks(
    rows: DataFrame,
    func: Callable[[TextBlock], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of a DataFrame with a binary ``text`` column."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield from func(block)

    set_default_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_blocks, schema)


def make_text_udf(
    func: Callable[[TextBlock], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to each block of a binary text column. No other column is sent to Python."""

    def process_blocks(text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(block)
                for block in iter_text_blocks([pa.record_batch({"text": text})])
            ]
        )

    return F.arrow_udf(process_blocks, result_type)
