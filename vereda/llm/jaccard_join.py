"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

Relations between sets are used to avoid redundant work (Wang, Qin, Lin, Zhang and Chang, "Leveraging set
relations in exact set similarity join", 2017):

* Identical sets are deduplicated before the join and identified by their smallest id.
* A set that matches a more representative one (its *leader*) becomes a *follower* and is delta-encoded as
  added and removed shingles. A leader and its followers form a group (``family``) with a single entry
  per posting list, so large numbers of near duplicates do not inflate the inverted index.
* ``skip_index`` generates the candidate pairs of groups that could contain a match.
* Only the leaders of a candidate pair are intersected. All other overlaps between the two groups are
  derived from that result and the followers' small deltas.

Two sets match, or are *linked*, when their similarity is at least the threshold. ASCII letters are
lowercased. A text shorter than the shingle size becomes a single shingle. Null and empty texts have
empty sets, which match nothing, including each other. Rows that share a ``doc_id`` are each evaluated on
their own text, and a shared id does not imply a match; rows with a null id are excluded. Other columns
are ignored, and empty input produces empty results. A task needs about 40 times the size of its longest
text in memory.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays
from vereda.llm.parcels import ShuffleConfig
from vereda.llm.shingle_sets import build_shingle_sets
from vereda.llm.skip_index import ENTRIES_PER_PART, find_candidate_pairs
from vereda.llm.text_blocks import text_bytes
from vereda.operators.components import connected_components
from vereda.operators.dedup import flag_first
from vereda.operators.frames import highest, union_all
from vereda.operators.joins import lookup_join
from vereda.operators.numbering import assign_ids
from vereda.storage.scratch import Workspace, stage, workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Number of smallest hashes used as a set's pivots. A set's leader is chosen from the sets it shares a pivot with.
_NUM_PIVOTS = 3
# Large groups are compared in subgroups, whose target size is the entries per posting list part divided by this.
_SUBGROUPS_PER_PART = 16


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its deduplicated ``set_id``; ``links`` holds the matching pairs of sets."""

    members: DataFrame
    links: DataFrame


def _document_key() -> Column:
    return F.struct("doc_id", "text_hash")


def _meets_threshold(threshold: Fraction, overlap, size, other_size):
    """Check whether the Jaccard similarity meets the threshold, without rounding. Accepts scalars, arrays and columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


class _Squad:
    """A subgroup of sets stored as deltas from their leader: ``sign`` is 1 for an added shingle, -1 for a removed one."""

    def __init__(self, leader: pa.Array, members: pa.StructArray):
        self.leader = np.sort(leader.to_numpy())
        self.ids = members.field("set_id").to_numpy()
        self.sizes = members.field("size").to_numpy()
        (added, added_offsets), (removed, removed_offsets) = (
            arrays.get_values_and_offsets(members.field(name))
            for name in ("added", "removed")
        )
        self.shingle = np.concatenate([added, removed])
        self.member = np.concatenate(
            [
                arrays.lengths_to_row_indices(np.diff(added_offsets)),
                arrays.lengths_to_row_indices(np.diff(removed_offsets)),
            ]
        )
        self.sign = np.repeat([1, -1], [len(added), len(removed)])

    def gains(self, other: "_Squad") -> np.ndarray:
        """Return each member's overlap with the other leader, minus the overlap between the two leaders."""
        return np.bincount(
            self.member,
            self.sign * arrays.contains(other.leader, self.shingle),
            len(self.ids),
        )

    def changes_to(self, shingles: np.ndarray) -> np.ndarray:
        """Return a matrix of delta signs with one row per member and one column per shingle. ``shingles`` must be sorted."""
        signs = np.zeros((len(self.ids), len(shingles)), np.float32)
        mask = arrays.contains(shingles, self.shingle)
        signs[self.member[mask], np.searchsorted(shingles, self.shingle[mask])] = (
            self.sign[mask]
        )
        return signs

    def overlaps(self, other: "_Squad", leader_overlap: int) -> np.ndarray:
        """Return the pairwise overlap matrix between the members of this subgroup and those of ``other``."""
        overlaps = leader_overlap + np.add.outer(
            self.gains(other), other.gains(self)
        ).astype(np.float64)
        changed_by_both = np.intersect1d(self.shingle, other.shingle)
        for start in range(0, len(changed_by_both), ENTRIES_PER_PART):
            shingles = changed_by_both[start : start + ENTRIES_PER_PART]
            overlaps += self.changes_to(shingles) @ other.changes_to(shingles).T
        return overlaps.astype(np.int64)


class _JoinStages:
    """Materialized intermediate results used to compute both similar pairs and connected components."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_size: int,
        threshold: float,
        grain: ShuffleConfig,
        per_part: int,
        work: Workspace,
    ):
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.per_part = per_part
        self.work = work
        self.documents = work.stage(
            build_shingle_sets(docs, shingle_size, self.threshold, grain, work)
        )
        self.sets = self._distinct_sets()
        self.families = work.stage(self._families())
        pairs = find_candidate_pairs(self._entries(), self.threshold, per_part, work)
        self.candidates = work.stage(self._with_overlap(pairs))

    def _distinct_sets(self) -> DataFrame:
        """Deduplicate sets by digest. ``set_id`` is the id of the set's ``first`` row, or a new id on collision."""
        set_attributes = [
            F.first(column).alias(column)
            for column in ("size", "commonness", "shared", "prefix")
        ]
        sets = (
            self.documents.dropna(subset="digest")
            .groupBy("digest")
            .agg(F.min(_document_key()).alias("first"), *set_attributes)
        )
        sets = self.work.stage(sets.withColumn("set_id", F.col("first.doc_id")))
        if sets.groupBy("set_id").count().filter("count > 1").isEmpty():
            return sets
        collisions = flag_first(
            sets.select("set_id", "digest"), ["set_id"], "digest", "named"
        ).filter("NOT named")
        new_ids = assign_ids(
            collisions.select("digest"),
            ["digest"],
            "new_id",
            highest(self.documents, "doc_id"),
        )
        sets = sets.join(new_ids, "digest", "left").withColumn(
            "set_id", F.coalesce("new_id", "set_id")
        )
        return self.work.stage(sets.drop("new_id"))

    def _side(self, side: str) -> DataFrame:
        return self.sets.select("set_id", "size", "shared").toDF(
            side, f"size_{side}", f"shared_{side}"
        )

    def _families(self) -> DataFrame:
        """Assign each set to a group (``family``), with the shingles ``added`` and ``removed`` relative to its leader."""
        pivot = F.explode(F.slice(F.sort_array("shared"), 1, _NUM_PIVOTS)).alias(
            "pivot"
        )
        priority = F.struct("commonness", "size", "set_id").alias("standing")
        pivots = self.work.stage(self.sets.select("set_id", priority, pivot))
        candidates = lookup_join(
            pivots,
            pivots.groupBy("pivot").agg(F.max("standing").alias("best")),
            "pivot",
        )
        candidates = candidates.select(
            F.col("set_id").alias("a"), F.col("best.set_id").alias("b"), "best"
        ).filter("a != b")
        candidates = (
            candidates.distinct().join(self._side("a"), "a").join(self._side("b"), "b")
        )
        deltas = {
            "added": F.array_except("shared_a", "shared_b"),
            "removed": F.array_except("shared_b", "shared_a"),
        }
        overlap = (F.size("shared_a") - F.size("added")).cast("bigint")
        matches = candidates.withColumns(deltas).filter(
            _meets_threshold(self.threshold, overlap, F.col("size_a"), F.col("size_b"))
        )
        best_leader = F.max_by(
            F.struct(F.col("b").alias("family"), "added", "removed"), "best"
        ).alias("choice")
        assignments = self.work.stage(
            matches.groupBy(F.col("a").alias("set_id"))
            .agg(best_leader)
            .select("set_id", "choice.*")
        )
        followers = assignments.join(
            assignments.select(F.col("family").alias("set_id")).distinct(),
            "set_id",
            "left_anti",
        )
        members = self.sets.select("set_id", "size", "prefix").join(
            followers, "set_id", "left"
        )
        return members.withColumn("family", F.coalesce("family", "set_id"))

    def _entries(self) -> DataFrame:
        """Build one index entry per group and prefix shingle, with the loosest ``size`` and ``rest`` bounds of any member."""
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_positions = self.families.selectExpr(
            "family", "size", "posexplode(reverse(prefix)) AS (before_last, shingle)"
        )
        suffix_length = F.expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        ) + F.col("before_last")
        bounds = [F.min("size").alias("size"), F.max(suffix_length).alias("rest")]
        return prefix_positions.groupBy("shingle", F.col("family").alias("name")).agg(
            *bounds
        )

    def _with_overlap(self, pairs: DataFrame) -> DataFrame:
        overlap = (
            F.size(F.array_intersect("shared_a", "shared_b"))
            .cast("bigint")
            .alias("overlap")
        )
        return (
            pairs.join(self._side("a"), "a")
            .join(self._side("b"), "b")
            .select("a", "b", "size_a", "size_b", overlap)
        )

    def _squads(self) -> DataFrame:
        """Split groups into bounded subgroups, recording the best-case member's ``size`` and ``added`` count for pruning."""
        group_sizes = self.families.groupBy("family").count()
        subgroup_id = F.pmod(
            F.xxhash64("set_id"),
            F.ceil(F.col("count") * _SUBGROUPS_PER_PART / self.per_part),
        ).alias("squad")
        members = F.collect_list(F.struct("set_id", "size", "added", "removed")).alias(
            "members"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        num_added = F.coalesce(F.array_size("added"), F.lit(0)).cast("bigint")
        best_case = F.max_by(
            F.struct("size", num_added.alias("added")),
            num_added * (numerator + denominator) - F.col("size") * numerator,
        )
        subgroups = lookup_join(
            self.families.drop("prefix"), group_sizes, "family"
        ).groupBy("family", subgroup_id)
        return self.work.stage(
            subgroups.agg(
                F.count("*").alias("count"), best_case.alias("easiest"), members
            )
        )

    def derived_links(self, pairs: DataFrame, one_is_enough: bool) -> DataFrame:
        """Derive the matching pairs between members of groups ``a`` and ``b`` from their leaders' ``overlap``."""
        threshold = self.threshold
        subgroups = self._squads()
        tiles = pairs.select("a", "b", "overlap")
        sides = {
            side: subgroups.toDF(
                side, *(f"{column}_{side}" for column in subgroups.columns[1:])
            )
            for side in "ab"
        }
        for side, side_df in sides.items():
            tiles = tiles.join(side_df.drop(f"members_{side}"), side)
        overlap_bound = (
            F.col("overlap") + F.col("easiest_a.added") + F.col("easiest_b.added")
        )
        tiles = tiles.filter(
            _meets_threshold(
                threshold,
                overlap_bound,
                F.col("easiest_a.size"),
                F.col("easiest_b.size"),
            )
        )
        # The subgroup joined first is shuffled once per tile (subgroup pair), so join the larger one last.
        should_swap = F.expr("a != b AND count_a > count_b")
        swap_columns = ["a", "squad_a", "squad_b", "b"]
        column_pairs = zip(swap_columns, reversed(swap_columns))
        tiles = tiles.withColumns(
            {
                column: F.when(should_swap, F.col(other)).otherwise(F.col(column))
                for column, other in column_pairs
            }
        )
        for side, side_df in sides.items():
            side_df = side_df.select(side, f"squad_{side}", f"members_{side}").join(
                self._side(side), side
            )
            tiles = tiles.join(side_df, [side, f"squad_{side}"])

        def compare_subgroups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for is_same_group, leader_overlap, *fields in zip(*batch.columns):
                    left = _Squad(fields[0].values, fields[1].values)
                    right = _Squad(fields[2].values, fields[3].values)
                    overlaps = left.overlaps(right, leader_overlap.as_py())
                    is_match = _meets_threshold(
                        threshold, overlaps, left.sizes[:, None], right.sizes
                    )
                    if is_same_group.as_py():
                        is_match &= left.ids[:, None] < right.ids
                    rows, columns = np.argwhere(is_match)[
                        : 1 if one_is_enough else None
                    ].T
                    if len(rows):
                        a = left.ids[rows]
                        b = right.ids[columns]
                        overlap = overlaps[rows, columns]
                        similarity = overlap / (
                            left.sizes[rows] + right.sizes[columns] - overlap
                        )
                        yield pa.record_batch(
                            {
                                "a": np.minimum(a, b),
                                "b": np.maximum(a, b),
                                "similarity": similarity,
                            }
                        )

        tiles = tiles.selectExpr(
            "a = b AS within",
            "overlap",
            "shared_a",
            "members_a",
            "shared_b",
            "members_b",
        )
        return tiles.mapInArrow(
            compare_subgroups, "a bigint, b bigint, similarity double"
        )

    def per_document(self, labels: DataFrame, default: Column) -> DataFrame:
        """Join ``labels`` to the documents on ``digest``. Documents with a null digest cannot match and get ``default``."""
        documents = self.documents.select(
            "doc_id", "text_hash", F.col("size").alias("n_shingles"), "digest"
        )
        singletons = documents.filter(F.col("digest").isNull()).withColumn(
            labels.columns[1], default
        )
        return stage(
            documents.join(labels, "digest").unionByName(singletons).drop("digest")
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    grain: ShuffleConfig = ShuffleConfig(),
    per_part: int = ENTRIES_PER_PART,
) -> SimilarPairs:
    """Return all matching pairs of distinct sets as ``(a, b, similarity)`` with ``a < b``, and each document's set.

    Near duplicates can produce a quadratic number of pairs; ``find_similarity_components`` avoids enumerating them.
    """
    with workspace(docs.sparkSession) as work:
        stages = _JoinStages(docs, shingle_size, threshold, grain, per_part, work)
        leaders = (
            stages.families.filter("family != set_id")
            .select(F.col("family").alias("set_id"))
            .distinct()
        )
        self_pairs = stages.sets.join(leaders, "set_id").selectExpr(
            "set_id AS a", "set_id AS b", "size(shared) AS overlap"
        )
        links = stages.derived_links(
            self_pairs.unionByName(stages.candidates.select(self_pairs.columns)),
            one_is_enough=False,
        )
        members = stages.per_document(
            stages.sets.select("digest", "set_id"), F.col("doc_id")
        )
        return SimilarPairs(members.drop("text_hash"), stage(links))


def count_links(pairs: SimilarPairs) -> DataFrame:
    """Return ``n_links`` for each ``doc_id``: the number of other rows it matches, including exact duplicates."""
    member_counts = pairs.members.groupBy("set_id").agg(F.count("*").alias("n_links"))
    directed_edges = pairs.links.selectExpr("stack(2, a, b, b, a) AS (own, set_id)")
    neighbour_counts = (
        lookup_join(directed_edges, member_counts, "set_id")
        .selectExpr("own AS set_id", "n_links")
        .unionByName(member_counts)
    )
    totals = neighbour_counts.groupBy("set_id").agg(
        (F.sum("n_links") - 1).alias("n_links")
    )
    return lookup_join(pairs.members, totals, "set_id").select("doc_id", "n_links")


def _compute_components(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    grain: ShuffleConfig,
    per_part: int,
) -> DataFrame:
    """Label each document with ``earliest``, the smallest document key in its connected component.

    A group is already connected through its leader, so pairs within it are never generated, and one edge
    is enough to connect two groups.
    """
    with workspace(docs.sparkSession) as work:
        stages = _JoinStages(docs, shingle_size, threshold, grain, per_part, work)
        leaders_match = _meets_threshold(
            stages.threshold, F.col("overlap"), F.col("size_a"), F.col("size_b")
        )
        follower_links = stages.derived_links(
            stages.candidates.filter(~leaders_match), one_is_enough=True
        )
        groups = stages.families.select("set_id", "family")
        follower_links = follower_links.join(groups.toDF("a", "family_a"), "a").join(
            groups.toDF("b", "family_b"), "b"
        )
        edges = (
            stages.candidates.filter(leaders_match)
            .select("a", "b")
            .union(follower_links.select("family_a", "family_b"))
        )
        sets = lookup_join(
            groups, connected_components(edges).toDF("family", "component"), "family"
        )
        sets = sets.join(stages.sets.select("set_id", "digest", "first"), "set_id")
        sets = work.stage(
            sets.select(
                "digest", "first", F.coalesce("component", "family").alias("component")
            )
        )
        labelled_sets = lookup_join(
            sets,
            sets.groupBy("component").agg(F.min("first").alias("earliest")),
            "component",
        )
        return stages.per_document(
            labelled_sets.select("digest", "earliest"), _document_key()
        )


def find_similarity_components(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    grain: ShuffleConfig = ShuffleConfig(),
    per_part: int = ENTRIES_PER_PART,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    components = _compute_components(docs, shingle_size, threshold, grain, per_part)
    return components.select(
        "doc_id", "n_shingles", F.col("earliest.doc_id").alias("component_id")
    )


def deduplicate_similar(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Remove near duplicates, keeping the full row with the smallest id per component and all rows with a null id.

    Dissimilar texts that share an id are in different components, so each can be kept. The texts are joined only
    to the keys that have rows to drop, so they are not shuffled if that table is small enough for Spark to broadcast.
    """
    join_keys = ["doc_id", "text_hash"]
    is_canonical = F.bool_or(_document_key() == F.col("earliest")).alias("stays")
    components = _compute_components(
        docs, shingle_size, threshold, ShuffleConfig(), ENTRIES_PER_PART
    )
    duplicate_keys = stage(
        components.groupBy(*join_keys)
        .agg(is_canonical, F.count("*").alias("copies"))
        .filter("NOT stays OR copies > 1")
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64(text_bytes()), F.struct("*")
    ).toDF(*join_keys, "row")
    output_dfs = [
        rows.filter("doc_id IS NOT NULL").join(duplicate_keys, join_keys, "left_anti"),
        rows.filter("doc_id IS NULL"),
    ]
    if not duplicate_keys.filter("stays").isEmpty():
        canonical_duplicates = rows.join(
            stage(duplicate_keys.filter("stays")), join_keys, "left_semi"
        )
        output_dfs.append(
            canonical_duplicates.groupBy(*join_keys).agg(
                F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
            )
        )
    return union_all(df.select("row") for df in output_dfs).select("row.*")
