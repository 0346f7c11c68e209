"""Front coding and LCP-aware merging of sorted runs of fixed-width byte strings.

Strings are the rows of a byte matrix. Each sorted run has an LCP array, ``shared``: the length of each
string's longest common prefix with its predecessor. The loser tree follows Bingmann, Eberle and Sanders,
"Engineering parallel string sorting" (2017). To vectorize it with NumPy, the runs are split into many
short *lanes* with one tree each, and all trees advance in lockstep.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vereda.llm import arrays

FAN_IN = 32
# Lane splitters are chosen from an evenly spaced sample of the strings.
_SAMPLE_SPACING = 8
_SAMPLES_PER_LANE = 16

# A player (tree entry) is packed into one integer, from high to low bits: its LCP with the string it last lost
# to, its next byte inverted, and its row. Of two players that lost to the same string, the larger sorts first.
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_SHARED_SHIFT = _ROW_BITS + 8


def sort_keys(strings: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the length of each string's longest common prefix with its predecessor."""
    lcp = np.zeros(len(strings), np.uint8)
    lcp[1:] = _common_prefix_length(strings[1:], strings[:-1])
    return lcp


def _tail_mask(shared: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint8) >= shared[:, None]


def front_code(strings: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Concatenate the strings, omitting the prefix that each shares with its predecessor."""
    return strings[_tail_mask(shared, strings.shape[1])]


def front_decode(tails: np.ndarray, shared: np.ndarray, width: int) -> np.ndarray:
    strings = np.zeros((len(shared), width), np.uint8)
    strings[_tail_mask(shared, width)] = tails
    rows = np.arange(len(shared))
    for column in range(shared.max(initial=0)):
        rows = rows[shared[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(shared[rows - 1] <= column, rows - 1, 0)
        )
        strings[rows, column] = strings[source_rows, column]
    return strings


class _LoserTrees:
    """One loser tree per lane. Leaf ``j`` of lane ``i`` reads rows ``starts[i, j]`` to ``stops[i, j]`` (exclusive)."""

    def __init__(
        self,
        strings: np.ndarray,
        shared: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        num_strings, self.width = strings.shape
        self.bytes = np.pad(strings.ravel(), (0, self.width + 16))
        self.octets, self.rests = arrays.octets(self.bytes), sliding_window_view(
            self.bytes, self.width
        )
        num_lanes, num_leaves = starts.shape
        non_empty = starts < stops
        sentinel = (-1 << _ROW_BITS) | num_strings

        self.successor = np.full(num_strings + 1, sentinel)
        self.successor[: num_strings - 1] = self._player(
            np.arange(1, num_strings), shared[1:].astype(np.int64)
        )
        self.successor[stops[non_empty] - 1] = sentinel
        self.leaf = np.full(num_strings + 1, num_leaves)
        lengths = (stops - starts).ravel()
        self.leaf[arrays.concat_ranges(starts.ravel(), lengths)] += (
            arrays.lengths_to_row_indices(lengths) % num_leaves
        )

        self.losers = np.empty((num_lanes, num_leaves), np.int64)
        players = np.where(
            non_empty, self._player(starts, np.zeros_like(starts)), sentinel
        )
        while (level_size := players.shape[1] // 2) > 0:
            winners, losers = self._play(
                players[:, 0::2].ravel(), players[:, 1::2].ravel()
            )
            self.losers[:, level_size : 2 * level_size] = losers.reshape(
                num_lanes, level_size
            )
            players = winners.reshape(num_lanes, level_size)
        self.winners = players.ravel()

    def _byte(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.bytes[rows * self.width + positions]

    def _player(self, rows: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return (shared << 8 | ~self._byte(rows, shared)) << _ROW_BITS | rows

    def _extend(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each row pair, skipping the first ``known_lcp`` bytes. The next eight usually suffice."""
        left = left * self.width + known_lcp
        right = right * self.width + known_lcp
        diff_bits = self.octets[left] ^ self.octets[right]
        lcp = known_lcp + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
        unresolved = np.flatnonzero(diff_bits == 0)
        lcp[unresolved] += _common_prefix_length(
            self.rests[left[unresolved] + 8], self.rests[right[unresolved] + 8]
        )
        return np.minimum(lcp, self.width)

    def _play(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare players pairwise and return winners and losers. Strings are read only when LCP and next byte tie."""
        winners = np.maximum(first, second)
        losers = np.minimum(first, second)
        ties = np.flatnonzero(((first ^ second) >> _ROW_BITS == 0) & (losers >= 0))
        left = winners[ties] & _ROW_MASK
        right = losers[ties] & _ROW_MASK
        lcp = self._extend(left, right, (winners[ties] >> _SHARED_SHIFT) + 1)
        swap_mask = np.where(
            self._byte(right, lcp) < self._byte(left, lcp), left ^ right, 0
        )
        winners[ties] ^= swap_mask
        losers[ties] = self._player(right ^ swap_mask, lcp)
        return winners, losers

    def pop(self) -> np.ndarray:
        """Pop the next player from each lane. Exhausted lanes return a negative sentinel."""
        popped, (num_lanes, num_leaves) = self.winners, self.losers.shape
        players = self.successor[popped & _ROW_MASK]
        leaf_nodes = self.leaf[popped & _ROW_MASK]
        losers = self.losers.ravel()
        tree_offsets = np.arange(num_lanes) * num_leaves
        for height in range(1, num_leaves.bit_length()):
            ancestors = tree_offsets + (leaf_nodes >> height)
            players, losers[ancestors] = self._play(players, losers[ancestors])
        self.winners = players
        return popped


def _split_into_lanes(
    keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each group of runs (one row of ``starts`` and ``stops``) into lanes, breaking ties by row index."""
    sample = np.arange(0, len(keys), _SAMPLE_SPACING)
    groups = np.searchsorted(starts[:, 0], sample, "right") - 1
    selected = np.lexsort((keys[sample], groups))[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    splitters = sample[selected, None]
    low = starts[groups[selected]]
    high = stops[groups[selected]]
    while (active := low < high).any():
        middle = (low + high) // 2
        middle_keys = keys.take(middle, mode="clip")
        is_before = active & np.where(
            middle < splitters,
            middle_keys <= keys[splitters],
            middle_keys < keys[splitters],
        )
        low = np.where(is_before, middle + 1, low)
        high = np.where(is_before, high, middle)
    return np.sort(np.vstack([starts, low]), axis=0), np.sort(
        np.vstack([low, stops]), axis=0
    )


def merge_runs(
    strings: np.ndarray, shared: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by ``offsets``. Return the row indices in sorted order and their LCP array."""
    order = np.arange(len(strings))
    offsets = np.unique(offsets)
    while (num_runs := len(offsets) - 1) > 1:
        num_leaves = min(FAN_IN, 1 << (num_runs - 1).bit_length())
        offsets = np.pad(offsets, (0, -num_runs % num_leaves), mode="edge")
        starts, stops = _split_into_lanes(
            sort_keys(strings),
            offsets[:-1].reshape(-1, num_leaves),
            offsets[1:].reshape(-1, num_leaves),
        )
        trees, lengths = _LoserTrees(strings, shared, starts, stops), (
            stops - starts
        ).sum(axis=1)
        players = np.stack([trees.pop() for _ in range(lengths.max())], axis=1)
        players = players[players >= 0]
        rows = players & _ROW_MASK
        shared = (players >> _SHARED_SHIFT).astype(np.uint8)
        order = order[rows]
        strings = strings.take(rows, axis=0)
        offsets = offsets[::num_leaves]
        lane_boundaries = np.cumsum(lengths[lengths > 0])[:-1]
        shared[lane_boundaries] = _common_prefix_length(
            strings[lane_boundaries], strings[lane_boundaries - 1]
        )
    return order, shared
