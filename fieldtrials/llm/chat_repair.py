"""Repair the order of roles in conversations and render them for training.

A legal conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant.  For each conversation the cheapest
set of repairs is found by dynamic programming over that automaton: a turn may
be merged into the one before it or get another role, and empty turns may be
inserted.

What a run of turns costs between any two states is a small table, and tables
of neighbouring runs combine.  So all turns are sorted across the tasks and long
conversations are cut into blocks of bounded size that are solved side by side.
No conversation has to fit in one task, however its turns are numbered, and the
repairs do not depend on where it is cut.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtrials.operators.grouped import map_groups
from fieldtrials.session import stored

ROLES = ("system", "user", "assistant")
START = 3
#: States (the last turn's role, or the start) and the turns that may follow.
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE_COST, INSERT_COST, RELABEL_COST, NAME_COST = 1.0, 2.0, 3.0, 0.5
BLOCK_TURNS = 1024
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _steps(role: str | None) -> dict[tuple[int, int], tuple[float, tuple]]:
    """Cheapest way from each state to each other over a turn of ``role``:
    cost, and (merged, role that is inserted before it or None)."""
    best = {}
    for state in FOLLOWS:
        for label in range(len(ROLES)):
            cost = 0.0 if role == ROLES[label] else RELABEL_COST if role in ROLES else NAME_COST * (1 + (label == 0))
            ways = [(cost + MERGE_COST, (True, None))] if state == label else []
            if label in FOLLOWS[state]:
                ways.append((cost, (False, None)))
            ways += [(cost + INSERT_COST, (False, new)) for new in FOLLOWS[state] if label in FOLLOWS[new]]
            if ways:
                best[state, label] = min(ways, key=lambda w: (w[0], str(w[1])))
    return best


STEPS = {role: _steps(role) for role in (*ROLES, None)}
#: Turns to insert after the last state, so that the assistant ends.
ENDINGS = {0: (1, 2), 1: (2,), 2: (), START: ()}


def known_role(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def run_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of a run of turns from each state (row) to each other, and the
    rank of each entry state among equally cheap ways to the same end.

    The way with the lowest states counted from its end ranks first, which is the
    one that ``repairs`` takes, so cuts do not change the choice."""
    total = np.full((4, 4), np.inf)
    np.fill_diagonal(total, 0.0)
    rank = np.repeat(np.arange(4.0)[:, None], 4, axis=1)
    for role in roles:
        step = np.full((4, 4), np.inf)
        for (a, b), (cost, _) in STEPS[role].items():
            step[a, b] = cost
        ways = total[:, :, None] + step[None]
        via = ways.argmin(axis=1)
        total = ways.min(axis=1)
        order = 4 * via + np.take_along_axis(rank, via, axis=1)
        rank = (order[:, None] > order[None]).sum(axis=1).astype(float)
    return np.stack([total, rank])


def block_states(costs: list[np.ndarray]) -> list[tuple[int, int]]:
    """Entry and exit state of each block on the cheapest way through all."""
    reach = [np.array([np.inf, np.inf, np.inf, 0.0])]
    for table, _ in costs:
        reach.append((reach[-1][:, None] + table).min(axis=0))
    state = int(np.argmin(reach[-1] + [INSERT_COST * len(ENDINGS[s]) for s in range(4)]))
    out = []
    for before, (table, rank) in zip(reach[-2::-1], reversed(costs)):
        ways = before + table[:, state]
        entry = int(np.argmin(np.where(ways == ways.min(), rank[:, state], np.inf)))
        out.append((entry, state))
        state = entry
    return out[::-1]


def repairs(roles: list[str | None], entry: int, end: int) -> list[tuple[int, bool, int | None]]:
    """Per turn its role, whether it is merged, and the role inserted before it."""
    reach = [{entry: 0.0}]
    for role in roles:
        after: dict[int, float] = {}
        for (a, b), (cost, _) in STEPS[role].items():
            if a in reach[-1] and reach[-1][a] + cost < after.get(b, np.inf):
                after[b] = reach[-1][a] + cost
        reach.append(after)
    out = []
    for role, before in zip(reversed(roles), reach[-2::-1]):
        steps = STEPS[role]
        start = min((a for a, b in steps if b == end and a in before), key=lambda a: (before[a] + steps[a, end][0], a))
        out.append((end, *steps[start, end][1]))
        end = start
    return out[::-1]


@lru_cache(maxsize=4096)
def _known_costs(roles: tuple[str | None, ...]) -> list[float]:
    """``run_costs`` as a flat list; short runs of roles come again and again."""
    return run_costs(list(roles)).ravel().tolist()


@lru_cache(maxsize=4096)
def _known_repairs(roles: tuple[str | None, ...], entry: int, end: int) -> list[tuple[int, bool, int | None]]:
    return repairs(list(roles), entry, end)


def _in_order(rows: pd.DataFrame) -> pd.DataFrame:
    return rows if rows["place"].is_monotonic_increasing else rows.sort_values("place")


def _placed(turns: DataFrame, partitions: int) -> DataFrame:
    """``turns`` with their ``place`` in the order of conversation, turn, role and
    text, and the ``block`` of at most ``BLOCK_TURNS`` places that it falls in.

    Places rise but have gaps between tasks.  Equal turns are told apart by
    ``copy``, so that any number of them can be dealt over several tasks."""
    order = ["conv_id", "turn", "role", "text", "copy"]
    ordered = (turns.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(partitions, *order)
               .sortWithinPartitions(*order).drop("copy").withColumn("place", F.monotonically_increasing_id()))
    return stored(ordered, "conversation-turns").withColumn("block", F.floor(F.col("place") / BLOCK_TURNS))


def _turn(role: int) -> str:
    return f"{OPEN}{ROLES[role]}\n"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its
    repaired ``role``, whether it was ``merged``, the role ``inserted`` before
    it, and its ``rendered`` part of the transcript.  ``part`` is the turn's position
    in its conversation.

    The parts of a conversation, in the order of ``turn`` and ``part``, make up
    its transcript.  Turns with equal numbers follow each other by role and text;
    those without a number come first.  Unknown and null roles take the role
    that fits; null texts are empty; markers within a text are broken up.  Turns
    without a conversation id form one conversation.
    """
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = _placed(turns.select("conv_id", "turn", "role", "text"), n)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    roles = lambda rows: tuple(known_role(r) for r in rows["role"])

    costs = map_groups(turns.select("conv_id", "block", "place", "role"), ["conv_id", "block"],
                       lambda key, rows: [(key["conv_id"], key["block"], len(rows), _known_costs(roles(_in_order(rows))))],
                       StructType.fromDDL(f"conv_id {id_type}, block long, turns int, costs array<double>"), n)

    def states(key: dict, rows: pd.DataFrame) -> list[tuple]:
        rows = rows.sort_values("block")
        ways = block_states([np.array(c).reshape(2, 4, 4) for c in rows["costs"]])
        firsts = rows["turns"].cumsum() - rows["turns"]
        return [(key["conv_id"], int(b), int(first), *way, i == len(rows) - 1)
                for i, (b, first, way) in enumerate(zip(rows["block"], firsts, ways))]

    plan = stored(map_groups(costs, ["conv_id"], states, StructType.fromDDL(
        f"plan_id {id_type}, plan_block long, first long, entry int, exit int, last boolean"), n), "conversation-blocks")

    def render(key: dict, rows: pd.DataFrame) -> list[tuple]:
        rows, out = _in_order(rows), []
        first, entry, end, last = (rows[c].iloc[0].item() for c in ("first", "entry", "exit", "last"))
        for i, (turn, text, (role, merged, new)) in enumerate(zip(rows["turn"], rows["text"], _known_repairs(roles(rows), entry, end))):
            text = (text or "").replace("<|", "< |")
            opened = "\n" if merged else (CLOSE if i or entry != START else "") + (
                "" if new is None else _turn(new) + CLOSE) + _turn(role)
            closed = ""
            if last and i == len(rows) - 1:
                closed = CLOSE + "".join(_turn(r) + CLOSE for r in ENDINGS[role])
            out.append((key["conv_id"], None if pd.isna(turn) else int(turn), first + i, ROLES[role], merged,
                        None if new is None else ROLES[new], opened + text + closed))
        return out

    joined = turns.join(plan, turns["conv_id"].eqNullSafe(plan["plan_id"]) & (turns["block"] == plan["plan_block"]))
    return map_groups(joined.drop("plan_id", "plan_block"), ["conv_id", "block"], render, StructType.fromDDL(
        f"conv_id {id_type}, turn long, part long, role string, merged boolean, inserted string, rendered string"), n)
