"""Repairs equal those of a plain search, however a conversation is cut. All chat turns are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest

from pairsift.llm import conversations
from pairsift.llm.conversations import (
    DEFAULT_COSTS,
    FAULT_TYPES,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from pairsift.llm.grammar import Grammar, re_pair
from pairsift.llm.turn_edits import START_TO_START_CELL, EditCosts, EditRules
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
WHITESPACE = " \t\n\v\f\r"
VALID_TRANSITIONS = ("su", "ua", "au")


def detect_faults(turns):
    seen = set()
    for role, text in turns:
        content = text.strip(WHITESPACE)
        fault_flags = not content, (role, text) in seen, content[-1:] not in ".!?"
        yield next(
            (fault for fault, has_fault in zip(FAULT_TYPES, fault_flags) if has_fault),
            None,
        )
        seen.add((role, text))


def find_min_cost_repair(turns, faults, costs=DEFAULT_COSTS):
    """Return the minimum-cost repair as (cost, edit script, repaired turns).

    Carries full edit scripts from turn to turn and tries insertions at every position.
    """

    def relax(best_paths, state, path, edit, cost, turn):
        if state + turn[0][:1] in (*VALID_TRANSITIONS, "^s", "^u"):
            candidate = (path[0] + cost, path[1] + edit, (*path[2], turn))
            best_paths[turn[0][0]] = min(
                candidate, best_paths.get(turn[0][0], candidate)
            )

    def with_insertions(best_paths):
        for state, path in best_paths.items():
            yield state, path
            for _ in range(3):
                role = "assistant" if state == "u" else "user"
                state = role[0]
                path = (path[0] + costs.insert, path[1] + "I", (*path[2], (role, "")))
                yield state, path

    best_paths = {"^": (0, "", ())}
    for (role, text), fault in zip(turns, faults):
        next_paths = {}
        penalty = costs.truncated * (fault == "truncated")
        for state, path in with_insertions(best_paths):
            delete_path = (path[0] + costs.delete, path[1] + "D", path[2])
            next_paths[state] = min(delete_path, next_paths.get(state, delete_path))
            if fault in (None, "truncated"):
                relax(next_paths, state, path, "K", penalty, (role, text))
                for new_role in "user", "assistant":
                    relax(
                        next_paths,
                        state,
                        path,
                        "R",
                        costs.rerole + penalty,
                        (new_role, text),
                    )
        best_paths = next_paths
    return min(path for state, path in with_insertions(best_paths) if state in "^a")


def brute_force_repairs(rows):
    """Return the expected (report row, repaired turns) for each conversation ID."""
    rows_by_conv, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append(
            (
                turn is not None,
                turn or 0,
                *(" " if value is None else value for value in (role, text)),
            )
        )
    for conv_id, conv_rows in rows_by_conv.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        faults = list(detect_faults(turns))
        cost, edit_script, repaired = find_min_cost_repair(turns, faults)
        gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in VALID_TRANSITIONS for a, b in pairwise(turns)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        expected[conv_id] = (
            conv_id,
            gaps,
            *map(faults.count, FAULT_TYPES),
            invalid_transitions,
            cost,
            edit_script,
            digest,
        ), list(repaired)
    return expected


@pytest.fixture(scope="module")
def chats():
    rng, rows = random.Random(1), []
    roles = ["user", "assistant", "system", "tool", "User", "agent", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "Again.",
        "Again.",
        "Done!\r\n",
        "Really? \x85",
        "😀",
        "\xa0",
        "Line.\nCut",
    ]
    for conv_id in [None, *range(150)]:
        for turn in range(400 if conv_id == 7 else rng.randrange(1, 10)):
            role = rng.choice(roles) if rng.random() < 0.3 else roles[turn % 2]
            text = (
                rng.choice(edge_case_texts) if rng.random() < 0.3 else f"Turn {turn}."
            )
            turn_number = rng.choice([turn] * 8 + [None, turn + 1, -turn])
            rows += [(conv_id, turn_number, role, text)] * rng.choice(
                [0, 1, 1, 1, 1, 2]
            )
    rows += [(200, None, "user", "Same.")] * 60 + [
        (201, 0, "system", "Alone."),
        (202, 0, "user", "long. " * 300_000),
    ]
    return [
        *rows,
        (203, -(2**63), "user", "First."),
        (203, 2**63 - 1, "assistant", "Last."),
    ]


def test_grammar_expands_to_input_sequences_and_leaves_no_repeated_pairs():
    rng = random.Random(2)
    sequences = [
        bytes(rng.choices(range(3), [8, 3, 1], k=rng.randrange(1, 60)))
        for _ in range(300)
    ] + [bytes(999)]
    left, right, lengths, heights, roots = Grammar.of(sequences, 3)

    def expand(symbol):
        return (
            expand(left[symbol]) + expand(right[symbol])
            if heights[symbol]
            else bytes([symbol])
        )

    assert [expand(root) for root in roots] == sequences and lengths[
        roots
    ].tolist() == list(map(len, sequences))
    rules, compressed = re_pair(sequences, 3)
    assert (
        rules[0] == (0, 0)
        and max(
            Counter(
                pair for sequence in compressed for pair in pairwise(sequence)
            ).values()
        )
        == 1
    )


def test_grammar_rules_are_shared_across_conversations():
    assert (
        len(
            Grammar.of(
                [b"\0\1" * rounds + b"\2" for rounds in range(1, 300)], 3
            ).heights
        )
        < 700
    )


@pytest.mark.parametrize(
    "costs",
    [
        DEFAULT_COSTS,
        EditCosts(1, 9, 2, 0),
        EditCosts(2, 2, 2, 2),
        EditCosts(0, 0, 1, 0),
    ],
)
def test_plans_use_lexicographically_smallest_min_cost_edit_script(costs):
    rng = random.Random(3)
    sequences = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUAx", repeat=length)
    ]
    sequences += [
        "".join(rng.choices(["ua"] * 9 + list("suaoSUAOx"), k=80)) for _ in range(30)
    ]
    plans = EditRules(costs)._plans(
        pa.array([f"{sequence}$" for sequence in sequences]),
        pa.array([START_TO_START_CELL] * len(sequences)),
    )
    for symbols, plan in zip(sequences, plans.to_pylist(), strict=True):
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        expected = find_min_cost_repair(
            [(symbol.lower(), "") for symbol in symbols], faults, costs
        )
        assert (
            plan["cost"],
            "".join(step["edit"] for step in plan["edits"]),
        ) == expected[:2]


@pytest.mark.parametrize("part_bytes", [2**22, 7000], ids=["whole", "cut"])
def test_report_and_repaired_turns_match_brute_force(
    spark, chats, part_bytes, monkeypatch
):
    monkeypatch.setattr(conversations, "FAN_IN", 16)
    turns_df = with_conflicting_columns(
        create_small_df(spark, chats, TURNS_SCHEMA).repartition(5),
        "chat",
        "part",
        "fault",
        "cost",
    )
    repairs = repair_conversations(turns_df, part_bytes=part_bytes)
    expected = brute_force_repairs(chats)
    assert to_multiset(build_repair_report(repairs)) == to_multiset(
        report for report, _ in expected.values()
    )

    repaired = defaultdict(list)
    turns_per_part = Counter()
    for row in sorted(
        explode_repaired_turns(repairs).collect(), key=lambda row: (row.part, row.place)
    ):
        repaired[row.conv_id].append((row.role, row.text))
        turns_per_part[row.conv_id, row.part] += row.edit != "I"
    assert repaired == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    assert all(
        re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
        for turns in repaired.values()
    )
    assert max(turns_per_part.values()) <= part_bytes // conversations.TURN_BYTES + 1


def test_empty_input_and_invalid_costs(spark):
    assert (
        build_repair_report(
            repair_conversations(create_small_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
