"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendpulse.llm.conversations import (
    COUNT_COLUMNS,
    _lattice,
    repair_conversations,
    explode_repaired_turns,
)
from lendpulse.llm.edit_lattice import Transition, find_shortest_path
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def brute_force_min_cost_edits(rows):
    """Return the minimum-cost `(cost, audit, repaired)` for `(role, text, fault)` rows by exhaustive search."""

    @cache
    def search(position, role_codes, num_inserted):
        if not re.fullmatch("s?(ua)*u?", role_codes):
            return None
        role_codes = re.sub("^s?(ua)+", "ua", role_codes)
        candidates = []

        def try_edit(cost, edit_code, output_turns, *next_state):
            if suffix := search(*next_state):
                candidates.append(
                    (
                        cost + suffix[0],
                        edit_code + suffix[1],
                        (*output_turns, *suffix[2]),
                    )
                )

        for role in ("user", "assistant") if num_inserted < 2 else ():
            try_edit(
                2, "I", [(role, "")], position, role_codes + role[0], num_inserted + 1
            )
        if position == len(rows):
            return min(
                [*candidates, *([(0, "", ())] if role_codes in ("", "ua") else [])],
                default=None,
            )
        original_role, text, fault = rows[position]
        try_edit(3, "D", [], position + 1, role_codes, 0)
        for cost, edit_code, role in [
            (0, "K", original_role),
            (2, "R", "user"),
            (2, "R", "assistant"),
        ]:
            if fault in (None, "truncated"):
                try_edit(
                    cost + bool(fault),
                    edit_code,
                    [(role, text)],
                    position + 1,
                    role_codes + (role[:1] or "?"),
                    0,
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def reference_repair(turns):
    """Return the `COUNT_COLUMNS` values, audit string and repaired `(role, text)` pairs for `(turn, role, text)` rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    rows = []
    for _, role, text in turns:
        fault_flags = (
            not text.strip(WHITESPACE),
            any(row[:2] == (role, text) for row in rows),
            text.strip(WHITESPACE)[-1:] not in ".!?",
        )
        rows.append(
            (
                role,
                text,
                next(
                    (
                        name
                        for name, has_fault in zip(COUNT_COLUMNS[1:], fault_flags)
                        if has_fault
                    ),
                    None,
                ),
            )
        )
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    fault_counts = [
        sum(row[2] == name for row in rows)
        for name in ("blank", "duplicate", "truncated")
    ]
    return (gaps, *fault_counts, invalid_transitions, *brute_force_min_cost_edits(rows))


def make_malformed_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usher", "", None]
    endings = [".", ".", "!", "? \n", "", ".\u00a0"]

    def make_turn(conv_id, turn_number):
        text = rng.choice(
            [
                None,
                " \t",
                "Again.",
                *(f"é{rng.randrange(999)}{end}" for end in endings * 2),
            ]
        )
        return (
            conv_id,
            rng.choice([None, turn_number + 1, *[turn_number] * 12]),
            rng.choice(roles),
            text,
        )

    sizes = {None: 7, -1: 70, **{conv_id: rng.randint(1, 9) for conv_id in range(150)}}
    rows = [
        make_turn(conv_id, turn_number)
        for conv_id, size in sizes.items()
        for turn_number in range(size)
    ]
    return [
        *rows,
        *rows[::25],
        *[(200, 1, "user", "Same.")] * 40,
        (201, 0, "assistant", "long " * 600_000),
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("suaxSUAX-", max_size=9))
def test_shortest_path_matches_brute_force(turn_codes):
    rows = [
        (
            code.lower(),
            "",
            "blank" if code == "-" else "truncated" if code.isupper() else None,
        )
        for code in turn_codes
    ]
    assert (
        find_shortest_path(_lattice(turn_codes + "$"), 0, 0)
        == brute_force_min_cost_edits(rows)[:2]
    )


@pytest.mark.parametrize("seed", range(40))
def test_zero_cost_ties_resolve_to_lexicographically_smallest_audit(seed):
    rng = random.Random(seed)
    state_pairs = [*product(range(3), repeat=2)]
    steps = [
        dict(
            zip(rng.sample(state_pairs, 6), zip(rng.choices([0, 0, 1], k=6), "abcdef"))
        )
        for _ in range(5)
    ]
    state_paths = (
        pairwise((0, *inner_states, 1)) for inner_states in product(range(3), repeat=4)
    )
    paths = (
        [step.get(pair) for step, pair in zip(steps, state_path)]
        for state_path in state_paths
    )
    candidates = [
        (sum(cost for cost, _ in path), "".join(label for _, label in path))
        for path in paths
        if all(path)
    ]
    lattice = [
        [Transition(*pair, *edge) for pair, edge in step.items()] for step in steps
    ]
    assert find_shortest_path(lattice, 0, 1) == min(candidates, default=None)


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Help"),
        (1, "user", "Hi!"),
        (2, "user", "Hello."),
        (2, "user", "Hi!"),
        (5, "user", "So?"),
    ]
    segments_df = repair_conversations(
        make_df(spark, TURNS_SCHEMA, [(9, *turn) for turn in turns])
    )
    # KKRDKI has the same cost but loses the lexicographic tie-break.
    assert rows_of(segments_df.select(*COUNT_COLUMNS, "audit")) == [
        (2, 0, 1, 1, 3, 8, "KKIKDR")
    ]
    assert [row[3:] for row in rows_of(explode_repaired_turns(segments_df))] == [
        (0, "system", "Help", "K"),
        (1, "user", "Hi!", "K"),
        (None, "assistant", "", "I"),
        (2, "user", "Hello.", "K"),
        (5, "assistant", "So?", "R"),
    ]


@pytest.mark.parametrize("stretch_rows", [1024, 4])
def test_repair_matches_reference_with_and_without_segmentation(spark, stretch_rows):
    rows = make_malformed_turns()
    turns_by_conv_id = defaultdict(list)
    actual = {}
    for conv_id, *turn in rows:
        turns_by_conv_id[conv_id].append(turn)
    segments_df = repair_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows).repartition(3)),
        stretch_rows,
    )
    for row in sorted(segments_df.collect(), key=lambda row: row.stretch):
        assert len(row.audit.replace("I", "")) <= stretch_rows
        segment = (
            *(row[name] for name in COUNT_COLUMNS),
            row.audit,
            tuple(turn[1:3] for turn in row.repaired),
        )
        actual[row.conv_id] = (
            tuple(map(lambda a, b: a + b, actual[row.conv_id], segment))
            if row.stretch
            else segment
        )
    assert actual == {
        conv_id: reference_repair(turns) for conv_id, turns in turns_by_conv_id.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        explode_repaired_turns(
            repair_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )
