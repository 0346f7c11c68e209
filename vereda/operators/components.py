"""Connected components by random contraction.

Each iteration maps every node to the member of its neighbourhood with the lowest hash, and rewrites
the edges between those representatives. The graph shrinks by a constant factor per iteration regardless of
its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.operators.joins import lookup_join
from vereda.storage.scratch import stage, workspace


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_df = edges_df.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return non_loop_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    ranks = {
        endpoint: F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    }
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranks.values()).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings, smallest first, to map each original node to its final representative."""
    components_df = mappings[-1]
    for mapping_df in reversed(mappings[:-1]):
        joined_df = lookup_join(
            mapping_df, components_df.toDF("component", "final"), "component"
        )
        components_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbour in a two-column edge list to a representative of its ``component``.

    Contraction runs until no edges remain. The number of iterations is logarithmic in the size of the largest component.
    """
    with workspace(edges_df.sparkSession) as scratch:
        edges_df, mappings = scratch.stage(_simplify_edges(edges_df)), []
        while True:
            mapping_df = scratch.stage(
                _select_representatives(edges_df, seed=len(mappings))
            )
            mappings.append(mapping_df)
            relabelled_df = lookup_join(
                lookup_join(edges_df, mapping_df.toDF("a", "new_a"), "a"),
                mapping_df.toDF("b", "new_b"),
                "b",
            )
            edges_df, edge_count = scratch.stage_counted(
                _simplify_edges(relabelled_df.select("new_a", "new_b"))
            )
            if not edge_count:
                return stage(_resolve_representatives(mappings))
