"""Tests for role repair (checked against exhaustive search) and chat formatting, using synthetic chats."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise, product
from random import Random

import pytest

from sidewatch.llm.chat import ChatTemplate, format_chats
from sidewatch.llm.role_repair import (
    FINAL_ROLE,
    ALLOWED_TRANSITIONS,
    START,
    STATES,
    RepairCosts,
    find_min_cost_edits,
    closing_roles,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, collect_records, collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (*STATES[1:], None)
COMPACT_TEMPLATE = ChatTemplate("[{role}:", "]", "+")


def compute_min_repair_cost(roles: tuple, costs: RepairCosts) -> int:
    """Compute the minimum repair cost using Dijkstra's algorithm over single edits."""
    queue, visited = [(0, 0, START)], set()
    while True:
        cost, position, state = heapq.heappop(queue)
        if (position, state) == (len(roles), FINAL_ROLE):
            return cost
        if (position, state) in visited:
            continue
        visited.add((position, state))
        for role in STATES[1:]:
            if role in ALLOWED_TRANSITIONS[state]:
                heapq.heappush(queue, (cost + costs.insert, position, role))
            if position < len(roles):
                relabel_cost = (
                    0
                    if role == roles[position]
                    else costs.relabel if roles[position] else costs.guess
                )
                if role in ALLOWED_TRANSITIONS[state]:
                    heapq.heappush(queue, (cost + relabel_cost, position + 1, role))
                if role == state:
                    heapq.heappush(
                        queue, (cost + relabel_cost + costs.merge, position + 1, role)
                    )


def is_valid_role_sequence(roles: list[str]) -> bool:
    return roles[-1] == FINAL_ROLE and all(
        role in ALLOWED_TRANSITIONS[state] for state, role in pairwise([START, *roles])
    )


@pytest.mark.parametrize(
    "costs",
    [RepairCosts(), RepairCosts(merge=9, insert=4, relabel=1), RepairCosts(merge=0)],
)
def test_repair_is_valid_and_optimal_for_all_short_sequences(costs):
    for roles in (
        roles for length in range(1, 5) for roles in product(ROLES, repeat=length)
    ):
        edits = find_min_cost_edits(roles, START, None, costs)
        suffix = closing_roles(edits[-1].role)
        assert is_valid_role_sequence(
            [
                *(
                    role
                    for edit in edits
                    if not edit.merged
                    for role in (*edit.inserted, edit.role)
                ),
                *suffix,
            ]
        )
        assert sum(edit.cost for edit in edits) + costs.insert * len(
            suffix
        ) == compute_min_repair_cost(roles, costs)


def test_renders_valid_chat_as_chatml(spark):
    turns = [
        (1, 2, "assistant", "Hi 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello 😀"),
    ]
    (row,) = collect_records(format_chats(make_df(spark, TURN_SCHEMA, turns)))
    messages = ["system\nBe brief.", "user\nHello 😀", "assistant\nHi 😀"]
    assert row["text"] == "".join(
        f"<|im_start|>{message}<|im_end|>\n" for message in messages
    )
    assert [
        row["text"][span["start"] : span["end"]] for span in row["assistant_spans"]
    ] == ["Hi 😀"]
    assert (row["part"], row["n_turns"], row["repair_cost"]) == (0, 3, 0)


def test_handles_each_repair_type_and_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    cases = {
        1: (
            [(0, "user", "a"), (1, " Human", "b"), (9, "GPT", "c")],
            "[user:a+b][assistant:c]",
            (1, 0, 0),
        ),
        2: (
            [(0, "assistant", "a"), (1, "user", None)],
            "[user:][assistant:a][user:][assistant:]",
            (0, 0, 2),
        ),
        3: ([(0, "user", "a"), (1, "system", "b")], "[user:a][assistant:b]", (0, 1, 0)),
        4: (
            [(None, "?", "b"), (5, None, "a"), (5, None, "a")],
            "[user:a][assistant:b]",
            (0, 2, 0),
        ),
        5: (
            [(0, "user", "b"), (0, "user", "a"), (1, "ai", "c")],
            "[user:a+b][assistant:c]",
            (1, 0, 0),
        ),
        6: (
            [(0, "user", ""), (1, "bot", long_text)],
            f"[user:][assistant:{long_text}]",
            (0, 0, 0),
        ),
        None: ([(None, None, None)], "[user:][assistant:]", (0, 1, 1)),
    }
    turns_df = with_conflicting_columns(
        make_df(
            spark,
            TURN_SCHEMA,
            [(conv_id, *turn) for conv_id, case in cases.items() for turn in case[0]],
        )
    )
    result_df = format_chats(turns_df, COMPACT_TEMPLATE).select(
        "conv_id", "text", "n_merged", "n_relabelled", "n_inserted"
    )
    assert {row[0]: (row[1], row[2:]) for row in collect_tuples(result_df)} == {
        conv_id: case[1:] for conv_id, case in cases.items()
    }
    assert collect_tuples(format_chats(make_df(spark, TURN_SCHEMA, []))) == []


@pytest.mark.usefixtures("as_if_large")
def test_splitting_long_conversation_preserves_repair_cost(spark):
    random = Random(1)
    roles_by_conv = {
        conv_id: random.choices(ROLES, k=length)
        for conv_id, length in {1: 300, 2: 8, 3: 7, None: 50}.items()
    }
    turns = [
        (conv_id, i**3, role, f"t{i}")
        for conv_id, roles in roles_by_conv.items()
        for i, role in enumerate(roles)
    ]
    turns += turns[:1] * 100
    result = collect_records(
        format_chats(
            make_df(spark, TURN_SCHEMA, turns).repartition(4),
            COMPACT_TEMPLATE,
            part_turns=7,
        ).orderBy("part")
    )
    for conv_id, roles in roles_by_conv.items():
        parts = [row for row in result if row["conv_id"] == conv_id]
        text, repaired_roles = "".join(row["text"] for row in parts), sum(
            (row["roles"] for row in parts), []
        )
        assert [row["part"] for row in parts] == list(range(-(-len(roles) // 7)))
        assert sum(row["repair_cost"] for row in parts) == compute_min_repair_cost(
            tuple(roles), RepairCosts()
        )
        assert re.fullmatch(
            "".join(rf"\[{role}:[t\d+]*\]" for role in repaired_roles), text
        ) and is_valid_role_sequence(repaired_roles)
        assert re.findall(r"t(\d+)", text) == [str(i) for i in range(len(roles))]
