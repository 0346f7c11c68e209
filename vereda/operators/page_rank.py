"""Weighted PageRank with a guaranteed relative error.

The iteration is ``visits = 1 + damping * inflow(visits)``. Dangling nodes need no special handling: they
teleport like any other node, which only scales the result, and the scores are normalized at the end.
If no node changes by more than ``tolerance`` in a step, every node is within that *relative* error of
its limit.

Steps run in cycles, with one Spark query per cycle. Each cycle starts from the linear combination of the
previous cycle's iterates that minimizes the residual (reduced rank extrapolation), which roughly halves
the number of steps needed.
"""

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vereda.operators.frames import highest
from vereda.operators.joins import lookup_join
from vereda.storage.scratch import stage

STEPS_PER_CYCLE = 8

# Above this out-degree, each step uses a join that can split skewed partitions, at the cost of an extra shuffle.
HOT_OUT_DEGREE = 1_000_000

_VISIT_COLUMNS = [f"visits_{step}" for step in range(STEPS_PER_CYCLE + 1)]
_STEP_PAIRS = list(combinations_with_replacement(range(STEPS_PER_CYCLE), 2))


def _build_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each node with its outgoing weight, out-degree and an integer ``id`` that is a cheaper join key."""
    endpoints_df = (
        edges_df.select("source", "weight")
        .union(edges_df.select("target", F.lit(None)))
        .toDF("node", "weight")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.sum("weight").alias("outflow"), F.count("weight").alias("degree")
    )
    return stage(nodes_df.withColumn("id", F.monotonically_increasing_id()))


def _build_transitions(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) of each edge.

    A self-loop with a null share keeps every node in the iteration and carries its earlier values forward.
    """
    sources_df = nodes_df.select("node", "id", "outflow").toDF(
        "source", "id", "outflow"
    )
    indexed_df = lookup_join(
        lookup_join(edges_df, sources_df, "source"),
        nodes_df.select("node", "id").toDF("target", "next_id"),
        "target",
    )
    transitions_df = indexed_df.select(
        "id", "next_id", (damping * F.col("weight") / F.col("outflow")).alias("share")
    )
    return stage(transitions_df.union(nodes_df.select("id", "id", F.lit(None))))


def _run_cycle(
    transitions_df: DataFrame, initial_df: DataFrame, is_skewed: bool
) -> tuple[DataFrame, dict]:
    """Run one cycle and return the visits after each step, along with convergence metrics."""
    carried_cols = [
        F.max(F.when(F.col("share").isNull(), F.col(name))).alias(name)
        for name in _VISIT_COLUMNS
    ]
    visits_df = initial_df.toDF("id", _VISIT_COLUMNS[0])
    for step, (prev_col, next_col) in enumerate(pairwise(_VISIT_COLUMNS), 1):
        flows_df = (
            lookup_join(transitions_df, visits_df, "id")
            if is_skewed
            else transitions_df.join(visits_df, "id")
        )
        inflow = F.coalesce(F.sum(F.col("share") * F.col(prev_col)), F.lit(0.0))
        visits_df = flows_df.groupBy(F.col("next_id").alias("id")).agg(
            *carried_cols[:step], (1 + inflow).alias(next_col)
        )

    deltas = [
        F.col(next_col) - F.col(prev_col)
        for prev_col, next_col in pairwise(_VISIT_COLUMNS)
    ]
    observation = Observation()
    observed_df = visits_df.observe(
        observation,
        F.sum(_VISIT_COLUMNS[-1]).alias("total"),
        F.max(F.abs(deltas[-1])).alias("largest_change"),
        F.sum(F.abs(deltas[-1])).alias("all_change"),
        *(
            F.sum(deltas[i] * deltas[j]).alias(f"overlap_{i}_{j}")
            for i, j in _STEP_PAIRS
        ),
    )
    return stage(observed_df), observation.get


def _solve_extrapolation_weights(metrics: dict) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of the step deltas."""
    gram_matrix = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    for i, j in _STEP_PAIRS:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"overlap_{i}_{j}"]
    # A small ridge term keeps the system solvable when the deltas are nearly collinear.
    weights = np.linalg.solve(
        gram_matrix + 1e-12 * np.diag(np.diag(gram_matrix)), np.ones(STEPS_PER_CYCLE)
    )
    return (weights / weights.sum()).tolist()


def page_rank(
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 4.5e-4,
    hot_degree: int = HOT_OUT_DEGREE,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges given as source, target and positive weight.

    Scores sum to 1, and each has a relative error of at most about twice the ``tolerance``.
    """
    edges_df = edges_df.toDF("source", "target", "weight").withColumn(
        "weight", F.col("weight").cast("double")
    )
    nodes_df = _build_nodes(edges_df)
    transitions_df = _build_transitions(edges_df, nodes_df, damping)
    is_skewed = highest(nodes_df, "degree") > hot_degree
    initial_df = nodes_df.select("id", F.lit(1.0))
    residual_bound = math.inf
    while True:
        visits_df, metrics = _run_cycle(transitions_df, initial_df, is_skewed)
        if (metrics["largest_change"] or 0) <= tolerance:
            score = F.col(_VISIT_COLUMNS[-1]) / (metrics["total"] or 1)
            return nodes_df.join(visits_df, "id").select("node", score.alias("score"))
        # Plain iteration is guaranteed to shrink the residual by the damping factor. Extrapolate only while that rate is met.
        weights = (
            _solve_extrapolation_weights(metrics)
            if metrics["all_change"] <= residual_bound
            else [0] * (STEPS_PER_CYCLE - 1) + [1]
        )
        residual_bound = (
            min(residual_bound, metrics["all_change"]) * damping**STEPS_PER_CYCLE
        )
        initial_df = visits_df.select(
            "id",
            sum(
                weight * F.col(name)
                for weight, name in zip(weights, _VISIT_COLUMNS[1:])
            ),
        )
