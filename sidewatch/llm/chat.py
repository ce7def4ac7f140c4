"""Repair the role sequences of chat logs at minimum cost and render them for training.

The number of turns collected into one row is bounded, so longer conversations are split into parts. Each part yields
a matrix of transition costs between automaton states. These matrices determine the states at the part boundaries,
and the parts are then repaired independently. The total cost is the same as for repairing the unsplit conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, floor, lit, sort_array, struct

from sidewatch.llm.role_repair import (
    ASSISTANT,
    START,
    STATES,
    RepairCosts,
    min_repair_costs,
    find_min_cost_edits,
    closing_roles,
    known_role,
)
from sidewatch.llm.tasks import Columns, map_partitions, with_computed_columns
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.running import sum_before, with_running_aggregates
from sidewatch.sources.scratch import materialize

TURNS_PER_PART = 1_024

_ROWS_PER_BATCH = 10_000
_RENDERED_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start bigint, end bigint>>, "
    "n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, repair_cost bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair each conversation in `turns_df` (conv_id, turn, role, text) and render it as one row of `text`.

    A valid conversation has an optional system message, then alternating user and assistant messages, with tool results
    after assistant messages, and ends with the assistant. Repair merges turns, relabels them or inserts empty messages
    to minimize the total `repair_cost`. `roles` lists the roles of the resulting messages, and `assistant_spans` holds
    the code point ranges of assistant content in `text`, for loss masking.

    Conversations longer than `part_turns` turns produce several rows, numbered by `part`, whose texts concatenate to
    the full conversation. Null text is treated as empty, and null or unknown roles are inferred. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are dropped. Rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    key = struct(col("conv_id").alias("conv_id")).alias("key")
    fields = [col(name).alias(name) for name in ("turn", "role", "text")]
    keyed_df = turns_df.select(
        key, struct(col("turn").isNull().alias("unnumbered"), *fields).alias("turn")
    )
    oversized_keys_df = materialize(
        keyed_df.groupBy("key").count().where(col("count") > part_turns),
        "conversations",
    )

    unsplit_df = _collect_turns(
        skew_aware_join(keyed_df, oversized_keys_df, ["key"], "left_anti").withColumn(
            "part", lit(0).cast("bigint")
        )
    )
    parts_df = unsplit_df.withColumns(
        {"entry": lit(START), "goal": lit(None).cast("string")}
    )
    if not oversized_keys_df.isEmpty():
        deduplicated_df = skew_aware_join(
            keyed_df, oversized_keys_df, ["key"], "left_semi"
        ).distinct()
        ranked_df = with_running_aggregates(
            deduplicated_df, ["key"], ["turn"], rank=sum_before(lit(1))
        )
        split_df = materialize(
            _collect_turns(
                ranked_df.withColumn("part", floor(col("rank") / part_turns))
            ),
            "conversations",
        )
        parts_df = parts_df.unionByName(
            split_df.join(_resolve_boundary_states(split_df, costs), ["key", "part"])
        )

    def render_batch(batch: pa.Array) -> Columns:
        rendered = [
            _render(**part, template=template, costs=costs)
            for part in batch.to_pylist()
        ]
        return {name: [part[name] for part in rendered] for name in rendered[0]}

    formatted_df = with_computed_columns(
        parts_df,
        struct("turns", "entry", "goal"),
        render_batch,
        _RENDERED_SCHEMA,
        part_turns,
    )
    return formatted_df.select("key.conv_id", "*").drop("key", "turns", "entry", "goal")


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy("key", "part").agg(sort_array(collect_set("turn")).alias("turns"))


def _resolve_boundary_states(parts_df: DataFrame, costs: RepairCosts) -> DataFrame:
    """Return each part's `entry` and `goal` states on its conversation's minimum-cost path. The last `goal` is null."""

    def compute_cost_matrices(roles: pa.Array) -> Columns:
        known_roles = [list(map(known_role, part)) for part in roles.to_pylist()]
        return {
            "between": [
                [min_repair_costs(part, entry, costs) for entry in STATES]
                for part in known_roles
            ]
        }

    def resolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, parts in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        ):
            states = _min_cost_states((part["between"] for part in parts), costs)
            for start in range(0, len(states) - 1, _ROWS_PER_BATCH):
                batch_states = states[start : start + _ROWS_PER_BATCH + 1]
                part_ids = range(start, start + len(batch_states) - 1)
                yield {
                    "key": [key] * len(part_ids),
                    "part": part_ids,
                    "entry": batch_states[:-1],
                    "goal": batch_states[1:],
                }

    cost_matrices_df = with_computed_columns(
        parts_df,
        col("turns.role"),
        compute_cost_matrices,
        "between array<array<double>>",
    ).drop("turns")
    sorted_df = cost_matrices_df.repartition("key").sortWithinPartitions("key", "part")
    return map_partitions(
        sorted_df,
        resolve_partition,
        f"key {parts_df.dtypes[0][1]}, part bigint, entry string, goal string",
    )


def _min_cost_states(
    cost_matrices: Iterator[Sequence], costs: RepairCosts
) -> list[str | None]:
    """Run the same Viterbi search used within a part, with one step per part. Stores only a few bytes per part."""
    min_costs = np.where(np.array(STATES) == START, 0, np.inf)
    backpointers = bytearray()
    for cost_matrix in cost_matrices:
        path_costs = min_costs[:, None] + np.array(cost_matrix)
        min_costs = path_costs.min(axis=0)
        backpointers.extend(path_costs.argmin(axis=0).tolist())
    state = np.argmin(
        min_costs
        + [costs.insert * len(closing_roles(final_state)) for final_state in STATES]
    )
    states = [None]
    for predecessors in np.frombuffer(backpointers, np.uint8).reshape(-1, len(STATES))[
        ::-1
    ]:
        state = predecessors[state]
        states.append(STATES[state])
    return states[::-1]


def _render(
    turns: Sequence[dict],
    entry: str,
    goal: str | None,
    template: ChatTemplate,
    costs: RepairCosts,
) -> dict:
    """Repair and render one part of a conversation.

    Closing a message is deferred until the next one opens, since the next part may still merge a turn into it.
    """
    input_roles = [known_role(turn["role"]) for turn in turns]
    edits = find_min_cost_edits(input_roles, entry, goal, costs)
    trailing_roles = () if goal else closing_roles(edits[-1].role)
    fragments, roles, spans, length = [], [], [], 0

    def open_messages(new_roles: Sequence[str]) -> str:
        text = "".join(
            template.closing + template.opening.format(role=role) for role in new_roles
        )
        is_first = entry == START and not roles
        roles.extend(new_roles)
        return text.removeprefix(template.closing) if is_first else text

    for turn, edit in zip(turns, edits):
        prefix = (
            template.joint
            if edit.merged
            else open_messages([*edit.inserted, edit.role])
        )
        content = turn["text"] or ""
        fragments += [prefix, content]
        length += len(prefix) + len(content)
        if edit.role == ASSISTANT and content:
            spans.append({"start": length - len(content), "end": length})
    if not goal:
        fragments += [open_messages(trailing_roles), template.closing]
    return {
        "text": "".join(fragments),
        "roles": roles,
        "assistant_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            edit.role != role for edit, role in zip(edits, input_roles)
        ),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(trailing_roles),
        "repair_cost": sum(edit.cost for edit in edits)
        + costs.insert * len(trailing_roles),
    }
