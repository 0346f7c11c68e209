"""Tag texts of any length with a ``Tagger``, using overlapping sliding windows merged by weighted voting.

Every character is run through the network. Each window is decoded independently and votes for its tags,
with a weight that tapers near edges where it has little context. The result is the valid tag sequence with
the most votes over the whole text, so a span can cross any number of window boundaries and is reported once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from vereda.llm import arrays, crf
from vereda.llm.char_tagger import PADDING, Tagger

# Approximate total characters per batch of windows, sized to keep each step's arrays in the CPU cache.
CHARACTERS_PER_BATCH = 1 << 18


class TaggedSpans(NamedTuple):
    """Spans ordered by text and position. ``start`` and ``end`` are character offsets in text ``row``."""

    row: np.ndarray
    kind: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """The window ``width`` in characters, and the ``overlap`` between consecutive windows (at most half the width)."""

    width: int = 512
    overlap: int = 64

    def __post_init__(self):
        if self.width < 1 or not 0 <= 2 * self.overlap <= self.width:
            raise ValueError(
                "windows need a width, and may overlap by at most half of it"
            )

    def over(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and length of each window over the concatenated texts."""
        sizes = np.diff(offsets)
        stride = self.width - self.overlap
        counts = np.maximum(-(-(sizes - self.overlap) // stride), sizes > 0)
        rows = arrays.lengths_to_row_indices(counts)
        starts = offsets[rows] + stride * arrays.concat_ranges(0, counts)
        return rows, starts, np.minimum(offsets[rows + 1] - starts, self.width)


def extract_symbols(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading byte of each UTF-8 character, and the text offsets converted to character offsets."""
    is_continuation = (data & 0xC0) == 0x80
    return data[~is_continuation], offsets - np.searchsorted(
        np.flatnonzero(is_continuation), offsets
    )


def _batch_by_length(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similar-length sequences as (indices, padded time-major positions, non-padding mask)."""
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        steps = np.arange(lengths[pending[0]])[:, None]
        batch, pending = np.split(pending, [CHARACTERS_PER_BATCH // len(steps) + 1])
        yield batch, starts[batch] + np.minimum(
            steps, lengths[batch] - 1
        ), steps < lengths[batch]


def _decode_windows(
    tagger: Tagger, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Viterbi-decode each window, yielding the window index, offset and tag of every character inside a span."""
    for window_ids, positions, mask in _batch_by_length(starts, lengths):
        tags = crf.viterbi_decode(
            tagger.scores(np.where(mask, symbols[positions], PADDING)),
            tagger.transitions,
            mask,
        )
        window_offset, batch_index = np.nonzero(tags)
        yield np.stack(
            [window_ids[batch_index], window_offset, tags[window_offset, batch_index]]
        )


def _resolve_votes(
    votes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the valid tag sequence with the most votes for each run of characters."""
    tags = np.empty(len(votes), np.uint8)
    transition_mask = crf.build_transition_mask(votes.shape[1])
    for _, positions, mask in _batch_by_length(starts, lengths):
        tags[positions[mask]] = crf.viterbi_decode(
            votes[positions].swapaxes(1, 2), transition_mask, mask
        )[mask]
    return tags


def tag_spans(
    tagger: Tagger,
    symbols: np.ndarray,
    offsets: np.ndarray,
    config: WindowConfig = WindowConfig(),
) -> TaggedSpans:
    """Return the tagged spans of concatenated texts. A character tagged as outside by all its windows stays outside."""
    rows, starts, lengths = config.over(offsets)
    window_id, window_offset, tag = np.hstack(
        [np.empty((3, 0), np.int64), *_decode_windows(tagger, symbols, starts, lengths)]
    )
    has_previous = starts > offsets[rows]
    has_next = starts + lengths < offsets[rows + 1]
    # The votes for each character, including those for the outside tag, sum to this weight.
    total_weight = config.overlap + 1
    edge_weights = np.where(
        has_previous[window_id], window_offset + 1, total_weight
    ), np.where(has_next[window_id], lengths[window_id] - window_offset, total_weight)

    candidates, candidate_index = np.unique(
        starts[window_id] + window_offset, return_inverse=True
    )
    votes = np.zeros((len(candidates), len(tagger.bias)))
    np.add.at(
        votes,
        (candidate_index, tag),
        np.minimum(np.minimum(*edge_weights), total_weight),
    )
    votes[:, crf.OUTSIDE_TAG] = total_weight - votes.sum(axis=1)
    row = np.searchsorted(offsets, candidates, "right") - 1
    kind, first, last = crf.tags_to_spans(
        _resolve_votes(
            votes, *arrays.find_runs(row, candidates - np.arange(len(candidates)))
        )
    )
    char_offsets = candidates - offsets[row]
    return TaggedSpans(row[first], kind, char_offsets[first], char_offsets[last] + 1)
