"""Tests that resolving renames by fixpoint iteration matches a sequential replay."""

import logging
import random

import pytest
from pyspark.sql import functions as F

from tests.support import plans_run, collect_tuples
from vereda.operators import renames
from vereda.operators.frames import create_literal_df
from vereda.operators.scans import Timeline

MEMBER_SCHEMA = "scope string, member bigint, name string"


def replay_sequentially(members, events):
    names = {(scope, member): name for scope, member, name in members}
    applied = []
    for event_id, (scope, member, name) in enumerate(events):
        owners = [
            key[1]
            for key, current_name in names.items()
            if key[0] == scope and current_name == name
        ]
        if name is None or owners in ([], [member]):
            names[scope, member] = name
            applied.append((event_id,))
    return applied


@pytest.fixture
def settle(spark, caplog):
    """Provide a function that checks renames against a sequential replay and returns (claim count, pass count)."""

    def resolve_and_check(members, events, **options):
        events_df = create_literal_df(
            spark,
            [(*event, event_id) for event_id, event in enumerate(events)],
            f"{MEMBER_SCHEMA}, id bigint",
        )
        with caplog.at_level(logging.INFO, renames.log.name):
            applied_df = renames.resolve_renames(
                create_literal_df(spark, members, MEMBER_SCHEMA),
                events_df,
                "id",
                **options,
            )
        assert collect_tuples(applied_df) == replay_sequentially(members, events)
        return next(
            (
                record.args
                for record in caplog.records
                if record.name == renames.log.name
            ),
            (0, 0),
        )

    return resolve_and_check


def make_rename_chain(scope, length, first_new_name):
    """Build members and rename events in which each member requests the previous member's name."""
    members = [(scope, member, f"name {member}") for member in range(length)]
    return members, [
        (scope, 0, first_new_name),
        *((scope, member, f"name {member - 1}") for member in range(1, length)),
    ]


@pytest.mark.parametrize("per_block", [50, 10_000])
def test_high_contention_renames_match_sequential_replay(settle, per_block):
    choice = random.Random(0).choice
    members = [
        ("even" if member % 2 == 0 else "odd", member, choice(["a", "b", "c", None]))
        for member in range(8)
    ]
    settle(
        members,
        [(*choice(members)[:2], choice([*"abcdeabcde", None])) for _ in range(300)],
        per_block=per_block,
    )


@pytest.mark.parametrize(("with_rivals", "claims"), [(False, 0), (True, 9)])
def test_only_conflicting_renames_are_resolved_iteratively(settle, with_rivals, claims):
    members = [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, None),
        (5, "e"),
        (6, "f"),
        (7, "twin"),
        (8, "twin"),
    ]
    non_conflicting = [(5, "g"), (5, "e"), (5, None), (6, "f"), (6, None), (7, "h")]
    conflicting = (
        [(2, "a"), (1, "z"), (2, "a"), (3, "c"), (4, "c")] if with_rivals else []
    )
    assert (
        settle(
            [("all", *row) for row in members],
            [("all", *row) for row in non_conflicting + conflicting],
        )[0]
        == claims
    )


def test_long_chains_converge_in_few_passes_whether_applied_or_rejected(settle):
    swaps = [("swaps", 0, "a"), ("swaps", 1, "b")], [
        ("swaps", 0, "b"),
        ("swaps", 1, "a"),
    ] * 500
    scenarios = [
        make_rename_chain("opens", 1000, "free"),
        make_rename_chain("blocked", 1000, "name 999"),
        swaps,
    ]
    members, events = (sum(lists, []) for lists in zip(*scenarios))
    assert settle(members, events)[1] <= 5


def test_long_high_contention_event_log_converges_in_few_passes(settle):
    randrange = random.Random(0).randrange
    members = [("all", member, f"name {member}") for member in range(10)]
    events = [("all", randrange(10), f"name {randrange(20)}") for _ in range(1200)]
    assert settle(members, events, per_block=400)[1] <= 3


def test_chains_across_many_blocks_converge_in_few_passes_and_are_not_broadcast(
    spark, settle
):
    with plans_run(spark, "BroadcastExchange") as broadcasts:
        assert (
            settle(*make_rename_chain("blocked", 100, "name 99"), per_block=10)[1] <= 5
        )
    assert broadcasts and not [node for node in broadcasts if "flips" in node]


def test_empty_members_and_events(settle):
    assert settle([], []) == (0, 0)


@pytest.mark.parametrize("per_block", [7, 1000])
def test_running_aggregates_carry_across_blocks(spark, per_block):
    rng = random.Random(0)
    rows = [
        (seq, rng.choice(["hot"] * 9 + ["rare", None]), rng.choice([None, -1, 2, 5]))
        for seq in range(200)
    ]
    df = create_literal_df(spark, rows, "turn bigint, key string, value int")
    value = F.col("value")
    result_df = Timeline(200, per_block).with_earlier(
        df, ["key"], total=(F.sum, value), most=(F.max, value)
    )
    preceding_values = [
        [row[2] for row in rows[:seq] if row[1] == key and row[2] is not None]
        for seq, key, _ in rows
    ]
    assert collect_tuples(result_df, "turn", "total") == [
        (seq, sum(values) if values else None)
        for seq, values in enumerate(preceding_values)
    ]
    assert collect_tuples(result_df, "turn", "most") == [
        (seq, max(values, default=None)) for seq, values in enumerate(preceding_values)
    ]
