"""Prefilter rows with a Bloom filter so that those that cannot match a batch are dropped before the shuffle.

Joining a batch of keys that is too large to broadcast would shuffle the whole table. Its Bloom filter takes under
three bytes per key, and is broadcast instead. This is a split-block filter (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007) stored as a table: a key hashes to one row and sets one bit per word.

Spark only injects its own runtime filters for batches of a few megabytes that were selected by a predicate.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This load factor gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Keeps the broadcast under 100 MB. Exceeding the capacity of these blocks raises the false positive rate.
MAX_BLOCKS = 1 << 20
# At this many keys per block, the false positive rate reaches 50%.
_USELESS_LOAD = 160
_WORDS = 8


def _block(keys: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks))


def _build_bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return the single-bit mask that a key sets in each word of its block."""
    second_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)}, 1)"
    bit_positions = (
        f"int(shiftright({second_hash}, {6 * word}) & 63)" for word in range(_WORDS)
    )
    return {
        f"bloom_word_{word}": F.expr(f"shiftleft(1L, {position})")
        for word, position in enumerate(bit_positions)
    }


def apply_bloom_filter(rows: DataFrame, *batches: DataFrame) -> DataFrame:
    """Return the rows that match any batch on that batch's columns, plus a few false positives, without shuffling ``rows``.

    The columns must have the same types on both sides. Each batch is read twice, so it should be staged.
    If any batch is too large for an effective filter, all rows are returned.
    """
    batch_sizes = [batch_df.count() for batch_df in batches]
    flagged_df = rows
    flag_cols = []
    if max(batch_sizes) > MAX_BLOCKS * _USELESS_LOAD:
        return rows
    for batch_df, batch_size in zip(batches, batch_sizes):
        block_index, masks = _block(
            batch_df.columns, min(batch_size // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        ), _build_bit_masks(batch_df.columns)
        bloom_df = batch_df.groupBy(block_index.alias("bloom_block")).agg(
            *(F.bit_or(masks[word]).alias(word) for word in masks)
        )
        all_bits_set = reduce(
            and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        )
        flag_cols.append(f"in_bloom_filter_{len(flag_cols)}")
        flagged_df = flagged_df.join(
            F.broadcast(bloom_df), block_index == F.col("bloom_block"), "left"
        )
        flagged_df = flagged_df.withColumn(flag_cols[-1], all_bits_set).drop(
            *bloom_df.columns
        )
    return flagged_df.filter(reduce(or_, map(F.col, flag_cols))).drop(*flag_cols)
