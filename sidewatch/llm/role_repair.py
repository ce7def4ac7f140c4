"""Minimum-cost repair of chat role sequences, using dynamic programming over a state machine of valid transitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = (
    "start",
    "system",
    "user",
    "assistant",
    "tool",
)
FINAL_ROLE = ASSISTANT

# Maps each state (the role of the previous message) to the roles that may follow it.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT, TOOL),
}

# Names used for each role in chat logs.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "ai", "bot", "gpt", "model"),
    TOOL: ("tool", "function", "observation"),
}
_ROLE_BY_ALIAS = {
    alias: role for role, aliases in ROLE_ALIASES.items() for alias in aliases
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit type. `guess` assigns a role where it is unknown; `relabel` overrides a known role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 5
    guess: int = 1


class Edit(NamedTuple):
    """A turn's repair: roles of empty messages inserted before it, its role, and whether it merges into the previous one."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool


def known_role(name: str | None) -> str | None:
    """Return the canonical role for `name`, ignoring case and surrounding whitespace, or None if it is unknown."""
    return _ROLE_BY_ALIAS.get((name or "").strip().lower())


def min_repair_costs(
    roles: Sequence[str | None], start_state: str, costs: RepairCosts
) -> list[float]:
    """Return the minimum cost of repairing `roles` from `start_state`, for each end state in `STATES`."""
    total_costs, _ = _viterbi_search(roles, start_state, costs)
    return [total_costs[state] for state in STATES]


def find_min_cost_edits(
    roles: Sequence[str | None],
    start_state: str,
    end_state: str | None,
    costs: RepairCosts,
) -> list[Edit]:
    """Return one edit per turn along the minimum-cost path from `start_state` to `end_state`.

    If `end_state` is None, use the cheapest end state, including the cost of inserting its `closing_roles`.
    """
    total_costs, backpointers = _viterbi_search(roles, start_state, costs)
    state = end_state or min(
        STATES,
        key=lambda last: total_costs[last] + costs.insert * len(closing_roles(last)),
    )
    edits = []
    for role, predecessors in zip(reversed(roles), reversed(backpointers)):
        edits.append(_transition_edits(role, costs)[state][predecessors[state]])
        state = predecessors[state]
    return edits[::-1]


def closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages needed to reach a valid end of conversation from `state`."""
    return (
        () if state == FINAL_ROLE else (*_filler_roles(state, FINAL_ROLE), FINAL_ROLE)
    )


def _viterbi_search(
    roles: Sequence[str | None], start_state: str, costs: RepairCosts
) -> tuple[dict[str, float], list[dict[str, str]]]:
    """Return the final cost of each state and the backpointers for each turn. Ties go to the first state in `STATES`."""
    total_costs, backpointers = {
        state: 0 if state == start_state else math.inf for state in STATES
    }, []
    for role in roles:
        edits = _transition_edits(role, costs)
        predecessors = {
            state: min(
                STATES, key=lambda prev: total_costs[prev] + edits[state][prev].cost
            )
            for state in STATES
        }
        total_costs = {
            state: total_costs[prev] + edits[state][prev].cost
            for state, prev in predecessors.items()
        }
        backpointers.append(predecessors)
    return total_costs, backpointers


@cache
def _transition_edits(
    role: str | None, costs: RepairCosts
) -> dict[str, dict[str, Edit]]:
    """Return the minimum-cost edit of a turn with `role` for every transition, indexed as `[state][previous state]`."""

    def min_cost_edit(prev: str, state: str) -> Edit:
        relabel_cost = 0 if state == role else costs.relabel if role else costs.guess
        candidates = []
        if (fillers := _filler_roles(prev, state)) is not None:
            candidates.append(
                Edit(relabel_cost + costs.insert * len(fillers), fillers, state, False)
            )
        if prev == state != START:
            candidates.append(Edit(relabel_cost + costs.merge, (), state, True))
        return min(candidates, default=Edit(math.inf, (), state, False))

    return {
        state: {prev: min_cost_edit(prev, state) for prev in STATES} for state in STATES
    }


def _filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of roles to insert between `state` and `role`, or None if `role` is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None
