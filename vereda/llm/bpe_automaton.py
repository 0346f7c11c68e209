"""Compile BPE merges into a deterministic finite automaton (DFA) that accepts exactly their tokenizations.

The construction follows Berglund, Martens and van der Merwe ("Constructing a BPE tokenization DFA",
2024). It starts from a single state with a self-loop for every byte. For each merge ``u v -> w``, it:

* adds an arc ``w`` parallel to every path ``u, v``, with the same target state;
* redirects the ``u`` arcs to a new copy of their target state that has no ``v`` arc.

Arcs with the same label always share a target, and each state has nearly all arcs, so two tables are enough
to store the DFA: the ``target`` state of each label, and a *bridge* table that maps each arc removed by a
merge to the merged label ``w``. Encoding scans a word byte by byte and records the last arc of the unique
accepted path for each prefix. It tries the new byte's arc first and, while the arc is missing, falls back
to its bridge from the state where that bridge starts. Merges are never searched or ranked at run time.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from vereda.llm import arrays

START_STATE = 0
_NONE = -1
# Words up to this length are encoded in one vectorized pass. Longer words would stall the rest of the batch.
_MAX_VECTORIZED_LENGTH = 512


class _HashTable:
    """A static linear-probing hash table from non-negative integers to labels, with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = (2 * len(keys) + 1).bit_length()
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        ranks = np.arange(len(keys))
        positions = np.maximum.accumulate(slots[order] - ranks) + ranks
        size = max(1 << self.bits, positions.max(initial=0) + 1) + 1
        self.keys = np.zeros(size, keys.dtype)
        self.values = np.full(size, _NONE, np.int32)
        self.keys[positions], self.values[positions] = keys[order], values[order]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - self.bits).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the first value stored for each key, or ``_NONE`` if the key is missing."""
        slots = self._slots(keys)
        values = self.values[slots]
        probing = np.flatnonzero((values != _NONE) & (self.keys[slots] != keys))
        while len(probing):
            slots[probing] = next_slots = slots[probing] + 1
            values[probing] = next_values = self.values[next_slots]
            probing = probing[
                (next_values != _NONE) & (self.keys[next_slots] != keys[probing])
            ]
        return values


class MergeAutomaton:
    """A tokenization DFA built from ``labels`` (token bytes by ID) and ``merges`` (``(u, v, w)`` IDs by rank)."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self.labels = labels
        self.lengths = np.array([len(label) for label in labels])
        self.of_byte = np.array(
            [labels.index(bytes([byte])) for byte in range(256)], np.int32
        )
        self.merges = np.array(merges, np.int32).reshape(-1, 3)

        # Merge n - 1 creates state n as a copy of state ``parent[n]``.
        target = [START_STATE] * len(labels)
        parent = [START_STATE]
        for left, right, merged in self.merges.tolist():
            target[merged] = target[right]
            parent.append(target[left])
            target[left] = len(parent) - 1
        self.target = np.array(target)
        parent = np.array(parent)

        # A state is missing the arc removed by its own merge, plus every arc missing from its parent.
        key_dtype = np.min_scalar_type(len(parent) * len(labels))
        keys = [np.zeros(0, key_dtype)]
        bridges = [np.zeros(0, np.int32)]
        states = ancestors = np.unique(self.target)
        while len(states := states[ancestors != START_STATE]):
            ancestors = ancestors[ancestors != START_STATE]
            keys.append(
                (states * len(labels) + self.merges[ancestors - 1, 1]).astype(key_dtype)
            )
            bridges.append(self.merges[ancestors - 1, 2])
            ancestors = parent[ancestors]
        # If two merges would remove the same arc, the earlier one takes precedence.
        self._bridges = _HashTable(
            np.concatenate(keys[::-1]), np.concatenate(bridges[::-1])
        )

    def _bridge(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._bridges.get(states * len(self.lengths) + labels)

    def _one_bridge(self, state: int, label: int) -> int:
        return int(self._bridge(np.array([state]), np.array([label]))[0])

    def accepts(self, ids: Sequence[int]) -> bool:
        """Return whether the IDs form a valid path, i.e. encoding their bytes as one word yields the same IDs."""
        merge_by_token = {
            merged: (rank, left)
            for rank, (left, _, merged) in enumerate(self.merges.tolist())
        }

        def has_arc(state: int, label: int, num_merges: int) -> bool:
            bridge = self._one_bridge(state, label)
            if bridge != _NONE and merge_by_token[bridge][0] < num_merges:
                return False
            return label not in merge_by_token or has_arc(
                state, merge_by_token[label][1], merge_by_token[label][0] + 1
            )

        def is_reachable(label: int) -> bool:
            """Check that the token encodes to itself. A merge with no matching path adds no arcs."""
            token_bytes = np.frombuffer(self.labels[label], np.uint8)
            return self.encode(token_bytes, np.array([0, len(token_bytes)]))[
                0
            ].tolist() == [label]

        states = [START_STATE, *self.target[list(ids)]]
        return all(
            is_reachable(label) and has_arc(state, label, len(self.merges))
            for state, label in zip(states, ids)
        )

    def _walk_together(
        self, arcs: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> list[np.ndarray]:
        """Overwrite a batch of words' byte arcs with the last arc of each prefix, and return token end positions."""
        prev_states = np.full(len(arcs), START_STATE)
        positions = starts
        ends = stops
        while len(positions):
            pending, labels = positions, arcs[positions]
            while len(pending):
                labels = self._bridge(
                    prev_states[pending + 1 - self.lengths[labels]], labels
                )
                bridged = np.flatnonzero(labels != _NONE)
                pending = pending[bridged]
                labels = labels[bridged]
                arcs[pending] = labels
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            prev_states[positions] = self.target[arcs[positions - 1]]
        token_ends, positions = [], stops - 1
        while len(positions):
            token_ends.append(positions)
            positions = positions - self.lengths[arcs[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return token_ends

    def _walk_alone(self, arcs: np.ndarray) -> np.ndarray:
        """Scalar version of ``_walk_together`` for a single word."""
        get_bridge = cache(self._one_bridge)
        prev_states = [START_STATE]
        last_arcs = []
        for label in arcs.tolist():
            while (
                merged := get_bridge(prev_states[-self.lengths.item(label)], label)
            ) != _NONE:
                label = merged
            last_arcs.append(label)
            prev_states.append(self.target.item(label))
        arcs[:], token_ends = last_arcs, [len(last_arcs) - 1]
        while (
            position := token_ends[-1] - self.lengths.item(last_arcs[token_ends[-1]])
        ) >= 0:
            token_ends.append(position)
        return np.array(token_ends)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning flat token IDs and each word's offset into them."""
        arcs = self.of_byte[data]
        is_token_end = np.zeros(len(data), bool)
        starts = offsets[:-1]
        stops = offsets[1:]
        is_short = np.diff(offsets) <= _MAX_VECTORIZED_LENGTH
        for positions in self._walk_together(arcs, starts[is_short], stops[is_short]):
            is_token_end[positions] = True
        for start, stop in zip(starts[~is_short], stops[~is_short]):
            is_token_end[start + self._walk_alone(arcs[start:stop])] = True
        return arcs[is_token_end], arrays.lengths_to_offsets(is_token_end)[offsets]
