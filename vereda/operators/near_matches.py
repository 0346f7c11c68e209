"""Fuzzy join strings by edit distance without a cross join.

A string split into ``max_distance + 1`` segments keeps at least one intact after ``max_distance`` edits,
and that segment's shift is bounded. Candidate pairs can therefore be generated by an equi-join on segments
(Li, Deng, Wang and Feng, "Pass-Join", 2011). No pair within the threshold is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment_key(
    text_col: str,
    target_length: Column,
    segment_index: Column,
    shift: Column,
    num_segments: int,
) -> Column:
    """Build the join key for one segment of a target of the given length, read from ``text_col`` offset by ``shift``."""
    start, end = (
        F.floor(target_length * boundary / num_segments).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    segment = F.substr(text_col, start + shift + 1, end - start)
    return F.struct(
        target_length.alias("length"),
        segment_index.alias("part"),
        segment.alias("piece"),
    )


def fuzzy_join(
    source_df: DataFrame,
    source_col: str,
    target_df: DataFrame,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, adding the Levenshtein ``distance``.

    A pair may appear more than once if several of its segments match.
    """
    num_segments = max_distance + 1
    indexed_df = target_df.withColumn(
        "part", F.explode(F.lit(list(range(num_segments))))
    )
    indexed_df = indexed_df.withColumn(
        "part",
        _segment_key(
            target_col, F.length(target_col), F.col("part"), F.lit(0), num_segments
        ),
    )
    # Some segment k is intact with at most k edits before it and at most max_distance - k after it.
    probes = [
        F.array(F.lit(length_diff), F.lit(segment_index), F.lit(shift))
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    length_diff, segment_index, shift = (F.col("part")[index] for index in range(3))
    probe_df = source_df.withColumn("part", F.explode(F.array(*probes)))
    probe_df = probe_df.withColumn(
        "part",
        _segment_key(
            source_col,
            F.length(source_col) - length_diff,
            segment_index,
            shift,
            num_segments,
        ),
    )
    candidates_df = probe_df.join(indexed_df, "part").withColumn(
        "distance", F.levenshtein(source_col, target_col)
    )
    return candidates_df.filter(F.col("distance") <= max_distance).drop("part")
