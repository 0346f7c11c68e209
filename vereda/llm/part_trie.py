"""Find the nearest codebook entry for many integer vectors by traversing a trie of the vectors.

The rows of a lexicographically sorted matrix form an implicit trie: a node at depth ``d`` is a run of
rows that share their first ``d`` dimensions. The squared distances from that prefix to all entries are
computed once per node and reused by its children, which add only the term for their own dimension.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of adjacent nodes processed in one vectorized step.
NODES_PER_BATCH = 2048


class LeafMatches(NamedTuple):
    """For each distinct row, the index of its ``first`` occurrence, its nearest ``entry`` and the squared ``distance``."""

    first: np.ndarray
    entry: np.ndarray
    distance: np.ndarray


class PartTrie:
    """An implicit trie over one or more lexicographically sorted rows. Duplicate rows share a leaf."""

    def __init__(self, parts: np.ndarray):
        self.parts = parts
        differs = parts[1:] != parts[:-1]
        # The first dimension in which each row differs from the previous row.
        self.branches = np.append(
            0, np.where(differs.any(axis=1), differs.argmax(axis=1), parts.shape[1])
        )

    def nearest(
        self, codebook: np.ndarray, nodes_per_step: int = NODES_PER_BATCH
    ) -> Iterator[LeafMatches]:
        """Traverse depth first and yield the nearest entries for the leaves in order. Ties go to the first entry.

        Distances are computed in the codebook's dtype.
        """
        root = np.zeros(1, np.intp)
        stack = [
            (0, root, len(self.parts), np.zeros((1, len(codebook)), codebook.dtype))
        ]
        while stack:
            depth, nodes, end, distances = stack.pop()
            if depth:
                distances += np.square(
                    self.parts[nodes, depth - 1, None] - codebook[:, depth - 1]
                )
            if depth == self.parts.shape[1]:
                yield LeafMatches(
                    nodes, distances.argmin(axis=1), distances.min(axis=1)
                )
                continue
            children = nodes[0] + np.flatnonzero(self.branches[nodes[0] : end] <= depth)
            parent_distances = distances[np.searchsorted(nodes, children, "right") - 1]
            for start in reversed(range(0, len(children), nodes_per_step)):
                batch = slice(start, start + nodes_per_step)
                stack.append((depth + 1, children[batch], end, parent_distances[batch]))
                end = children[start]
