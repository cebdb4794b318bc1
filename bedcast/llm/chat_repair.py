"""Repairing the order of speakers in conversations at the least cost, then rendering them.

A conversation is legal if an optional system turn is followed by user and
assistant in alternation, ending with the assistant.  Each turn may be merged
into the one before, given another role, or have empty turns put before it; the
cheapest choice for the whole conversation is found by dynamic programming over
the states of that grammar.

Long conversations are split into stretches.  Each stretch is first reduced to
its cheapest way between any two states, these are chained for the
conversation, and then every stretch is repaired between its two fixed ends.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.storage import staged

ROLES = ("system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "customer": "user", "bot": "assistant", "gpt": "assistant",
           "ai": "assistant", "model": "assistant", "agent": "assistant"}
#: What may follow the start (-1) and each role.
NEXT = {-1: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
#: Giving a turn to or taking it from the system changes its sense more than swapping the speakers.
RELABEL, RELABEL_SYSTEM, MERGE, INSERT = 2.0, 4.0, 1.0, 3.0
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
#: Turn numbers in one stretch.
STRETCH = 1000


def _insertions() -> dict[tuple[int, int], tuple[int, ...]]:
    """The fewest empty turns that lead from one state to another."""
    ways = {(s, s): () for s in NEXT}
    for n in (1, 2, 3):
        for way in itertools.product(range(3), repeat=n):
            for s in NEXT:
                if all(b in NEXT[a] for a, b in itertools.pairwise((s, *way))):
                    ways.setdefault((s, way[-1]), way)
    return ways


WAYS = _insertions()


def _relabel(role: int, to: int) -> float:
    return 0.0 if role == to else RELABEL_SYSTEM if 0 in (role, to) else RELABEL


def _steps(role: int) -> dict[tuple[int, int], tuple[float, str, tuple[int, ...]]]:
    """Cheapest cost, action and empty turns before it that take a turn of ``role`` from one state to another."""
    steps = {}
    for (start, before), way in WAYS.items():
        for to in NEXT[before]:
            option = (INSERT * len(way) + _relabel(role, to), "keep" if to == role else "relabel", way)
            steps[start, to] = min(option, steps.get((start, to), option))
        if start == before != -1:
            option = (MERGE + _relabel(role, start), "merge", ())
            steps[start, start] = min(option, steps.get((start, start), option))
    return steps


#: By the role's number; the last is for turns whose role is unknown.
STEPS = [_steps(role) for role in (0, 1, 2, 3)]
COSTS = np.full((4, 4, 4), np.inf)
for _role, _table in enumerate(STEPS):
    for (_a, _b), _step in _table.items():
        COSTS[_role, _a + 1, _b + 1] = _step[0]


def _runs(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[list[dict]]:
    """Neighbouring rows with equal keys."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, run in itertools.groupby(rows, lambda row: [row[k] for k in keys]):
        yield list(run)


def repair(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation in legal order, with their rendered text.

    Columns: conv_id, stretch and place (their order), turn, given_role, role,
    action (keep, relabel, merge or insert), text and rendered.  Joining
    ``rendered`` in order gives the conversation's whole text.  Roles are
    compared without case and outer blanks; null and unknown roles may become any role.
    Null texts are empty.  A null turn comes last; turns with equal numbers are
    ordered by role and text, and repeated rows stay.  Rows with a null conv_id
    form one conversation.  Other columns are ignored.
    """
    name = F.lower(F.trim("role"))
    number = F.coalesce(*[F.when(name.isin([r, *[a for a, b in ALIASES.items() if b == r]]), i)
                          for i, r in enumerate(ROLES)], F.lit(3))
    turns = conversations.select(
        "conv_id", "turn", F.col("role").alias("given_role"), F.coalesce("text", F.lit("")).alias("text"),
        number.alias("number"), F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit((1 << 62))).alias("stretch"))
    turns = (turns.repartition("conv_id", "stretch")
             .sortWithinPartitions("conv_id", "stretch", F.col("turn").asc_nulls_last(), "number", "text"))

    def reduce_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ("conv_id", "stretch")):
            best = COSTS[run[0]["number"]]
            for row in run[1:]:
                best = (best[:, :, None] + COSTS[row["number"]][None]).min(1)
            yield pa.RecordBatch.from_pylist([{"conv_id": run[0]["conv_id"], "stretch": run[0]["stretch"],
                                               "costs": best.ravel().tolist()}], costs)

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ("conv_id",)):
            total, back = np.array([0.0, np.inf, np.inf, np.inf]), []
            for row in run:
                options = total[:, None] + np.array(row["costs"]).reshape(4, 4)
                back.append(options.argmin(0))
                total = options.min(0)
            closing = [INSERT * len(WAYS[s, 2]) for s in (-1, 0, 1, 2)]
            state, out = int((total + closing).argmin()), []
            for i in range(len(run) - 1, -1, -1):
                before = int(back[i][state])
                out.append({"conv_id": run[i]["conv_id"], "stretch": run[i]["stretch"], "enter": before - 1,
                            "leave": state - 1, "last": i == len(run) - 1})
                state = before
            yield pa.RecordBatch.from_pylist(out, ends)

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ("conv_id", "stretch")):
            total, back = np.full(4, np.inf), []
            total[run[0]["enter"] + 1] = 0
            for row in run:
                options = total[:, None] + COSTS[row["number"]]
                back.append(options.argmin(0))
                total = options.min(0)
            states = [run[0]["leave"] + 1]
            for before in reversed(back):
                states.append(int(before[states[-1]]))
            states.reverse()
            out = []

            def add(row: dict, before: int, role: int, action: str, text: str, out: list = out) -> None:
                opening = "\n" if action == "merge" else CLOSE * (before >= 0) + OPEN.format(ROLES[role])
                given = row if action != "insert" else {}
                out.append({"conv_id": row["conv_id"], "stretch": row["stretch"], "place": len(out),
                            "turn": given.get("turn"), "given_role": given.get("given_role"), "role": ROLES[role],
                            "action": action, "text": text, "rendered": opening + text})

            for row, a, b in zip(run, states[:-1], states[1:], strict=True):
                _, action, way = STEPS[row["number"]][a - 1, b - 1]
                before = a - 1
                for role in way:
                    add(row, before, role, "insert", "")
                    before = role
                add(row, before, b - 1, action, row["text"])
            if run[0]["last"]:
                before = states[-1] - 1
                for role in WAYS[before, 2]:
                    add(run[-1], before, role, "insert", "")
                    before = role
                out[-1]["rendered"] += CLOSE
            for first in range(0, len(out), STRETCH):
                yield pa.RecordBatch.from_pylist(out[first:first + STRETCH], rendered)

    key = pa.int64()
    costs = pa.schema({"conv_id": key, "stretch": key, "costs": pa.list_(pa.float64())})
    ends = pa.schema({"conv_id": key, "stretch": key, "enter": key, "leave": key, "last": pa.bool_()})
    rendered = pa.schema({"conv_id": key, "stretch": key, "place": key, "turn": key, "given_role": pa.string(),
                          "role": pa.string(), "action": pa.string(), "text": pa.string(), "rendered": pa.string()})
    stretches = turns.select("conv_id", "stretch", "number").mapInArrow(
        reduce_stretches, "conv_id long, stretch long, costs array<double>")
    fixed = staged(stretches.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(
        chain, "conv_id long, stretch long, enter long, leave long, last boolean"), "stretch-ends")
    joined = (turns.join(fixed, turns.conv_id.eqNullSafe(fixed.conv_id) & (turns.stretch == fixed.stretch))
              .select(turns["*"], "enter", "leave", "last")
              .repartition("conv_id", "stretch")
              .sortWithinPartitions("conv_id", "stretch", F.col("turn").asc_nulls_last(), "number", "text"))
    return joined.mapInArrow(render, "conv_id long, stretch long, place long, turn long, given_role string, "
                                     "role string, action string, text string, rendered string")
