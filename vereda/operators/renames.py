"""Resolve renames in parallel, under the constraint that names are unique among the active members of a scope.

A claim is a member's initial name or one of its rename events. Members with no name conflicts have all their renames
accepted with a join. For the rest, the accept/reject decisions are the fixpoint of the following pass, starting
from "all accepted":

1. The accepted renames split each member's history into intervals, each with a single name.
2. A rename is accepted if no other member has an open interval for that name at its position (``turn``) in the log.

A decision depends only on earlier ones. The first decision that a pass changes is therefore final, as are all before
it, and the only fixpoint is the result of a sequential replay. With passes alone, a change would propagate by one
rename per pass, so longer logs would need more passes. Between passes, the log is therefore split into blocks that are
replayed in parallel, each from the names that the current decisions imply at its start. A member's next rename
overwrites its state, so a block usually ends in the correct state even if it starts from a wrong one, and in the worst
case each replay finalizes one more block. This does not help in a dependency chain, where each rename depends on the
one that releases its name, so every few passes the changes are instead propagated along whole chains by pointer doubling.
"""

import logging
from collections import Counter
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vereda.operators.frames import union_all
from vereda.operators.joins import flag_key_exists, lookup_join
from vereda.operators.numbering import number_rows
from vereda.operators.scans import POSITIONS_PER_BLOCK, Timeline
from vereda.storage.scratch import Workspace, stage, workspace

log = logging.getLogger(__name__)

PASSES_PER_DOUBLING = 4
EVENTS_PER_REPLAY_BLOCK = 10_000

_CLAIM_COLUMNS = ["scope", "member", "name", "event", "turn"]


def _with_conflict_flag(claims_df: DataFrame) -> DataFrame:
    """Flag all claims of members that hold or request a contested name.

    A name is contested if more than one member claims it and at least one of those claims is a rename.
    """
    is_contested = (F.min("member") != F.max("member")) & (F.count("event") > 0)
    contested_names_df = (
        claims_df.groupBy("scope", "name")
        .agg(is_contested.alias("contested"))
        .filter("contested")
    )
    conflicting_members_df = (
        lookup_join(claims_df, contested_names_df, "scope", "name")
        .filter("contested")
        .select("scope", "member")
        .distinct()
    )
    return flag_key_exists(claims_df, conflicting_members_df, "rival")


def _evaluate_claims(claims_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Re-evaluate each claim against the current decisions, adding these columns:

    * ``flips``: whether the claim's decision changes.
    * ``hinge``: the position of the claim it depends on. This is the last attempt to release the name, provided
      that attempt was made by another member and has the same decision.
    * ``held``: the member's name just before the claim.
    * ``holders``: the number of members holding the requested name just before the claim.
    """
    accepted = F.col("accepted")
    name = F.col("name")
    changes_name = F.col("moves")
    history_df = timeline.with_earlier(
        claims_df,
        ["scope", "member"],
        held=(F.max, F.when(accepted, F.struct("turn", name))),
    )
    history_df = history_df.withColumn("moves", ~name.eqNullSafe(F.col("held.name")))

    # A rename opens an interval for the new name and closes the interval for the old one.
    start, end = (
        F.struct(F.col(name_col).alias("at"), F.lit(delta).alias("by"))
        for name_col, delta in (("name", 1), ("held.name", -1))
    )
    bounds = F.inline(
        F.array_compact(
            F.array(start, F.when(changes_name & F.col("held.name").isNotNull(), end))
        )
    )
    sweep_df = timeline.with_earlier(
        history_df.select(
            *_CLAIM_COLUMNS,
            accepted,
            changes_name,
            bounds,
            F.col("held.name").alias("held"),
        ),
        ["scope", "at"],
        open=(F.sum, F.when(accepted & changes_name, F.col("by"))),
        exit=(F.max, F.when(F.col("by") < 0, F.struct("turn", "member", accepted))),
    )
    holder_count = F.coalesce("open", F.lit(0))
    other_holder_count = holder_count - (~changes_name).cast("int")
    flips = accepted != (
        F.col("event").isNull() | name.isNull() | (other_holder_count == 0)
    )
    depends_on = F.when(
        ~flips & F.expr("exit.member != member AND exit.accepted = accepted"),
        F.col("exit.turn"),
    )
    new_columns = {"holders": holder_count, "flips": flips, "hinge": depends_on}
    return (
        sweep_df.filter("by > 0")
        .withColumns(new_columns)
        .select(*_CLAIM_COLUMNS, accepted, "held", *new_columns)
    )


def _replay_blocks(evaluated_df: DataFrame, block_size: int) -> DataFrame:
    """Replay each block of claims assuming the decisions before it are correct. The next pass verifies this."""
    output_schema = evaluated_df.select(*_CLAIM_COLUMNS, "accepted").schema.toNullable()

    def replay_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("turn")
        # ``holder_deltas`` is each name's holder count in the replay minus its count under the current decisions.
        current_names = {}
        holder_deltas = Counter()
        accepted = []
        for claim in block.to_pylist():
            member, requested_name, held_name = (
                (claim["scope"], claim[field]) for field in ("member", "name", "held")
            )
            current_name = current_names.setdefault(member, held_name)
            other_holder_count = (
                claim["holders"]
                + holder_deltas[requested_name]
                - (current_name == requested_name)
            )
            accepted.append(
                claim["event"] is None
                or claim["name"] is None
                or other_holder_count == 0
            )
            if claim["accepted"]:
                holder_deltas[held_name] += 1
                holder_deltas[requested_name] -= 1
            if accepted[-1]:
                holder_deltas[current_name] -= 1
                holder_deltas[requested_name] += 1
                current_names[member] = requested_name
        return block.select(_CLAIM_COLUMNS).append_column(
            "accepted", pa.array(accepted)
        )

    blocks_df = evaluated_df.drop("flips", "hinge").withColumn(
        "stretch", F.expr(f"turn DIV {block_size}")
    )
    return blocks_df.groupBy("stretch").applyInArrow(replay_block, output_schema)


def _stage_and_count(
    df: DataFrame, condition: Column, scratch: Workspace
) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        scratch.stage(df.observe(observation, F.count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


def _propagate_flips(evaluated_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Also flip claims that transitively depend on a flipped claim. This is a heuristic that the next pass verifies.

    The links compress so well that, without the merge hints, every step would broadcast them all through the driver.
    """
    links_df = evaluated_df.select("turn", "flips", "hinge")
    unresolved = True
    while unresolved:
        jumped_df = lookup_join(
            links_df,
            links_df.toDF("hinge", "hinge_flips", "further").hint("merge"),
            "hinge",
        )
        jumped_df = jumped_df.selectExpr(
            "turn", "coalesce(hinge_flips, flips) AS flips", "further AS hinge"
        )
        links_df, unresolved = _stage_and_count(
            jumped_df, F.col("hinge").isNotNull(), scratch
        )
    return evaluated_df.drop("flips", "hinge").join(links_df.hint("merge"), "turn")


def _iterate_to_fixpoint(
    claims_df: DataFrame, timeline: Timeline, scratch: Workspace
) -> DataFrame:
    """Run passes until no decision changes, then return the accepted claims."""
    claims_df = claims_df.withColumn("accepted", F.lit(True))
    for pass_number in count(1):
        evaluated_df, flip_count = _stage_and_count(
            _evaluate_claims(claims_df, timeline), F.col("flips"), scratch
        )
        if not flip_count:
            log.info(
                "%d claims of rivals settled in %d passes", timeline.turns, pass_number
            )
            return evaluated_df.filter("accepted")
        if pass_number % PASSES_PER_DOUBLING == 0:
            claims_df = _propagate_flips(evaluated_df, scratch).selectExpr(
                *_CLAIM_COLUMNS, "accepted != flips AS accepted"
            )
        else:
            claims_df = scratch.stage(
                _replay_blocks(
                    evaluated_df, min(timeline.per_block, EVENTS_PER_REPLAY_BLOCK)
                )
            )


def resolve_renames(
    members_df: DataFrame,
    events_df: DataFrame,
    order: str,
    per_block: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Return the ``order`` values of the accepted events. The ``order`` column must be unique and non-null.

    Both inputs have the columns ``scope``, ``member`` and ``name``. ``members_df`` holds the initial names,
    which need not be unique. An event with a null name, such as a deletion, releases the member's name. No task
    sorts more than ``per_block`` events for one member or name.
    """
    members_df = members_df.select("scope", "member", "name")
    with workspace(members_df.sparkSession) as scratch:
        claims_df = scratch.stage(
            union_all(
                [
                    members_df,
                    events_df.select(*members_df.columns, F.col(order).alias("event")),
                ]
            )
        )
        claims_df, conflict_count = _stage_and_count(
            _with_conflict_flag(claims_df), F.col("rival"), scratch
        )
        accepted_df = claims_df.filter("NOT rival").select("event")
        if conflict_count:
            conflicts_df, position_count = number_rows(
                claims_df.filter("rival"), ["event", "scope", "member"], "turn", start=0
            )
            accepted_df = accepted_df.union(
                _iterate_to_fixpoint(
                    conflicts_df.select(_CLAIM_COLUMNS),
                    Timeline(position_count, per_block),
                    scratch,
                ).select("event")
            )
        return stage(accepted_df.dropna().toDF(order))
