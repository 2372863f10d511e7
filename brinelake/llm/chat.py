"""Repairing the roles of chat turns at the least cost, and rendering them for training.

A legal chat is an optional system message, then user and assistant in turn, with the
assistant last. Each turn can stay, take another role, or be merged into the message
before it; empty messages can be put in between. Dynamic programming over the roles finds
the cheapest way. The costs of a stretch of turns form a small matrix, so a chat of any
length is solved in blocks: first each block's matrix, then the roles between blocks, then
the turns inside. No task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.sources.inputs import read_input
from brinelake.storage import stored

MERGE, INSERT, RELABEL = 1, 2, 3
#: The role of the message before; "" begins a chat.
STATES = ("", "system", "user", "assistant")
_NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
_BLOCK_ROWS = 100_000
TURNS = "conv_id long, turn long, place long, role string, new_role string, action string, inserted array<string>, cost int, rendered string"


def _between(state: str, role: str) -> list[str]:
    """The fewest empty messages that make `role` legal behind `state`."""
    ways = [[]]
    while True:
        for way in ways:
            if role in _NEXT[(way or [state])[-1]]:
                return way
        ways = [[*way, role] for way in ways for role in _NEXT[(way or [state])[-1]]]


def _steps() -> dict[str | None, list[tuple[int, int, int, str, list[str]]]]:
    """For each role of a turn, all ways to take it: state before and after, cost, action, messages put in."""
    found = {}
    for role in (*STATES[1:], None):
        ways = []
        for before, state in enumerate(STATES):
            for after, new in enumerate(STATES[1:], 1):
                change = 0 if new == role else RELABEL
                if state == new:
                    ways.append((before, after, change + MERGE, "merge", []))
                if new != "system" or not state:
                    empty = _between(state, new)
                    ways.append((before, after, change + INSERT * len(empty), "keep" if new == role else "relabel", empty))
        found[role] = ways
    return found


_STEPS = _steps()
_ENDING = {state: [*_between(state, "assistant"), "assistant"] if state != "assistant" else [] for state in STATES}
_END_COST = np.array([INSERT * len(_ENDING[state]) for state in STATES], float)


def _reached(roles: list[str | None], costs: np.ndarray) -> list[np.ndarray]:
    """Least cost of every state before the first turn and behind each one."""
    out = [costs]
    for role in roles:
        new = np.full(len(STATES), np.inf)
        for before, after, cost, _, _ in _STEPS[role]:
            new[after] = min(new[after], out[-1][before] + cost)
        out.append(new)
    return out


def _from(state: int) -> np.ndarray:
    """Costs that allow one state alone."""
    return np.where(np.arange(len(STATES)) == state, 0.0, np.inf)


def repair(roles: list[str | None], before: int = 0, after: int | None = None) -> list[tuple[str, str, list[str], int]]:
    """The cheapest new role, action, empty messages in front, and cost of each turn.

    The states before and behind the turns may be given; else the turns are a whole chat.
    Of equal ways, the first in the order of `STATES` is taken, and a merge before others.
    """
    reached = _reached(roles, _from(before))
    state = int(np.argmin(reached[-1] + _END_COST)) if after is None else after
    out = []
    for i in range(len(roles) - 1, -1, -1):
        step = next(s for s in _STEPS[roles[i]] if s[1] == state and reached[i][s[0]] + s[2] == reached[i + 1][state])
        out.append((STATES[state], step[3], step[4], step[2]))
        state = step[0]
    return out[::-1]


def _chats(block: pa.Table) -> Iterator[tuple[int | None, pa.Table]]:
    """The stretches of a sorted block that belong to one conversation each."""
    start = 0
    for conv_id, rows in groupby(block["conv_id"].to_pylist()):
        size = sum(1 for _ in rows)
        yield conv_id, block.slice(start, size)
        start += size


def _known(turns: pa.Table) -> list[str | None]:
    named = ((role or "").strip().lower() for role in turns["role"].to_pylist())
    return [role if role in STATES[1:] else None for role in named]


def _edges(block: pa.Table) -> pa.Table:
    """Cost matrices of the first and the last conversation of a block, which may go on beyond it."""
    chats = list(_chats(block.sort_by("place")))
    rows = []
    for i in sorted({0, len(chats) - 1}):
        conv_id, turns = chats[i]
        roles = _known(turns)
        costs = np.concatenate([_reached(roles, _from(state))[-1] for state in range(len(STATES))])
        rows.append({"block": block["block"][0].as_py(), "conv_id": conv_id, "nth": i, "costs": costs.tolist()})
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int32()), ("conv_id", pa.int64()), ("nth", pa.int32()), ("costs", pa.list_(pa.float64()))]))


def _boundaries(edges: list) -> dict[tuple[int, int], tuple[int, int | None]]:
    """State before and behind the part of each conversation that is cut by blocks; None behind its last part."""
    found = {}
    for _, group in groupby(sorted(edges, key=lambda e: (e["block"], e["nth"])), key=lambda e: e["conv_id"]):
        parts = list(group)
        reached = [_from(0)]
        tables = [np.array(p["costs"]).reshape(len(STATES), -1) for p in parts]
        for table in tables:
            reached.append((reached[-1][:, None] + table).min(axis=0))
        state = int(np.argmin(reached[-1] + _END_COST))
        for i in range(len(parts) - 1, -1, -1):
            before = int(np.argmin(reached[i] + tables[i][:, state]))
            found[parts[i]["block"], parts[i]["nth"]] = before, None if i == len(parts) - 1 else state
            state = before
    return found


def _message(role: str, text: str = "") -> str:
    return f"<|im_start|>{role}\n{text}"


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render all conversations; a row for each turn, as the columns `TURNS`.

    `turns` needs conv_id, turn, role and text. Turns are taken by number, nulls first; equal
    numbers by role and text. A role that is null or unknown must be relabelled. Null texts
    count as empty. Joined in the order of `place`, the `rendered` parts of a conversation
    are its transcript. Rows without a conv_id are one conversation.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "text", "row"]
    blocks = max(1, -(-rows.count() // _BLOCK_ROWS), int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = rows.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
    placed = stored(ranged.select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place")), "turns")
    # Two small rows from each block, whatever the number of turns.
    edges = placed.select("conv_id", "role", "block", "place").groupBy("block").applyInArrow(_edges, "block int, conv_id long, nth int, costs array<double>")
    cut = _boundaries(edges.collect())

    def render(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        number, out = block["block"][0].as_py(), []
        for nth, (_, chat) in enumerate(_chats(block)):
            before, after = cut.get((number, nth), (0, None))
            state = STATES[before]
            steps = repair(_known(chat), before, after)
            for i, (text, (role, action, inserted, cost)) in enumerate(zip(chat["text"].to_pylist(), steps)):
                text = text or ""
                closed = "<|im_end|>\n"
                front = f"\n\n{text}" if action == "merge" else (closed if state else "") + "".join(_message(r) + closed for r in inserted) + _message(role, text)
                if after is None and i == len(steps) - 1:
                    front += closed + "".join(_message(r) + closed for r in _ENDING[role])
                    cost += INSERT * len(_ENDING[role])
                out.append((role, action, inserted, cost, front))
                state = role
        kinds = {"new_role": pa.string(), "action": pa.string(), "inserted": pa.list_(pa.string()), "cost": pa.int32(), "rendered": pa.string()}
        made = {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*out))}
        return pa.table({name: block[name] for name in ("conv_id", "turn", "place", "role")} | made)

    return placed.groupBy("block").applyInArrow(render, TURNS)


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered."""
    return format_chats(read_input(spark, folder, "conversations"))
