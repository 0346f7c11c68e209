"""Textbook reference implementations of the graph and string algorithms."""

import numpy as np


def edit_distance(source, target):
    current_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, current_row = current_row, [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
    return current_row[-1]


def components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def stationary_distribution(edges, damping=0.85):
    """Return each node's stationary probability (PageRank) by solving the transition matrix's linear system."""
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    if not node_index:
        return {}
    transitions = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(node_index)) - damping * transitions.T,
        np.full(len(node_index), (1 - damping) / len(node_index)),
    )
    return dict(zip(node_index, ranks))
