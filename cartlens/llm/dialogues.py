"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong side.

A repaired conversation has at most one system turn, at its start, and then user
and assistant turns in pairs. The cheapest edits that lead there are a shortest
path: each turn moves between four states (what the conversation ends with so
far), and its costs form a small matrix under minimum and plus. Equal turns in a
row share one matrix, whose binary powers are computed once and kept, so a run of
any length is crossed in a few steps. The edits are then read off by following
the costs from the start.

Conversations are sorted over all partitions, not gathered by key, so a long one
is spread over many tasks for its costs. Only its digest, which has to pass over
the text in order, is left to one task, and that holds one partition's piece of
it at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.scan import in_ranges

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

Costs = tuple[float, ...]
Matrix = tuple[Costs, ...]
Run = tuple[tuple[str, str], int]  # a symbol and how often it follows itself

# What a conversation ends with so far; a user turn may follow all but itself.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}
# Costs of ending here: an open turn still needs its answer.
ENDING: Costs = (0, 2 * INSERT, INSERT, 0)


def _then(step: Matrix, after: Costs) -> Costs:
    return tuple(min(c + a for c, a in zip(row, after)) for row in step)


def _product(first: Matrix, second: Matrix) -> Matrix:
    columns = list(zip(*second))
    return tuple(tuple(min(a + b for a, b in zip(row, col)) for col in columns) for row in first)


UNIT: Matrix = tuple(tuple(0 if i == j else inf for j in range(4)) for i in range(4))


class Steps:
    """Costs of runs of equal turns, from cached binary powers, and the edits they come from.

    A turn's symbol is its role's initial and its fault: ``gone`` if it has to be
    deleted, ``cut`` if it costs extra to leave in, else empty.
    """

    def __init__(self) -> None:
        self._powers: dict[tuple[str, str], list[Matrix]] = {}
        self._edits: dict[tuple, tuple[str, int]] = {}

    @staticmethod
    def _choices(symbol: tuple[str, str], state: int) -> Iterator[tuple[str, float, int]]:
        """Edits of one turn in alphabetic order: letter, cost and the state after it."""
        role, fault = symbol
        yield "D", DELETE, state
        if fault != "gone":
            extra = CUT_OFF if fault == "cut" else 0
            if (role, state) in _KEPT:
                yield "K", extra, _KEPT[role, state]
            yield "R", REROLE + extra, _NEXT[state]

    def power(self, symbol: tuple[str, str], k: int) -> Matrix:
        """Costs of ``2**k`` turns with this symbol, turns inserted before each of them included."""
        powers = self._powers.setdefault(symbol, [])
        if not powers:
            step = [[inf] * 4 for _ in range(4)]
            for before in range(4):
                state, spent = before, 0
                for _ in range(3):  # inserting more than two turns in a row leads nowhere new
                    for _, cost, after in self._choices(symbol, state):
                        step[before][after] = min(step[before][after], spent + cost)
                    state, spent = _NEXT[state], spent + INSERT
            powers.append(tuple(map(tuple, step)))
        while len(powers) <= k:
            powers.append(_product(powers[-1], powers[-1]))
        return powers[k]

    def before(self, symbol: tuple[str, str], n: int, after: Costs) -> Costs:
        """Cheapest costs from each state in front of ``n`` equal turns, given those behind them."""
        for k in range(n.bit_length()):
            if n >> k & 1:
                after = _then(self.power(symbol, k), after)
        return after

    def matrix(self, runs: list[Run]) -> Matrix:
        """Costs of crossing all runs from each state to each state."""
        out = UNIT
        for symbol, n in runs:
            for k in range(n.bit_length()):
                if n >> k & 1:
                    out = _product(out, self.power(symbol, k))
        return out

    def _edit(self, symbol: tuple[str, str], state: int, after: Costs) -> tuple[str, int]:
        """The cheapest edits at one turn, turns inserted before it included; of equal ones the first by alphabet."""
        least = min(after)
        known = (symbol, state, tuple(a - least for a in after))
        if known not in self._edits:
            costs, letters = _then(self.power(symbol, 0), after), ""
            while DELETE + after[state] != costs[state] and INSERT + costs[_NEXT[state]] == costs[state]:
                letters, state = letters + "I", _NEXT[state]
            letter, state = next((x, s) for x, c, s in self._choices(symbol, state) if c + after[s] == costs[state])
            self._edits[known] = letters + letter, state
        return self._edits[known]

    def _unroll(self, symbol: tuple[str, str], n: int, state: int, after: Costs) -> Iterator[tuple[str, int]]:
        """The edits of each of ``n`` equal turns, found by halving the run along its powers."""
        if n == 1:
            yield self._edit(symbol, state, after)
            return
        k = (n - 1).bit_length() - 1
        for letters, state in self._unroll(symbol, n - (1 << k), state, _then(self.power(symbol, k), after)):
            yield letters, state
        yield from self._unroll(symbol, 1 << k, state, after)

    def follow(self, runs: list[Run], state: int, after: Costs) -> Iterator[tuple[str, int]]:
        """The edits at every turn of the runs and the state each leads to."""
        behind = [after]
        for symbol, n in reversed(runs[1:]):
            behind.append(self.before(symbol, n, behind[-1]))
        for (symbol, n), after in zip(runs, reversed(behind)):
            for letters, state in self._unroll(symbol, n, state, after):
                yield letters, state


def _runs(rows: list[dict]) -> list[Run]:
    """Runs of equal symbols; a row stands for ``copies`` equal turns, of which later ones repeat the first."""
    out: list[list] = []
    for r in rows:
        role = r["role"][:1]
        fault = "gone" if r["blank"] or r["repeated"] else "cut" if r["cut"] else ""
        for symbol, n in (((role, fault), 1), ((role, "gone"), r["copies"] - 1)):
            if n and out and out[-1][0] == symbol:
                out[-1][1] += n
            elif n:
                out.append([symbol, n])
    return [(symbol, n) for symbol, n in out]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list[dict]]]:
    """(conversation, partition, rows) of every piece of a conversation, one at a time."""
    rows = (r for batch in batches for r in batch.to_pylist())
    for (conv, part), mine in groupby(rows, key=lambda r: (r["conv"], r["part"])):
        yield conv, part, list(mine)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs of a partition's first and last conversation, the only ones that may go on in another partition."""
    steps, held = Steps(), []
    for conv, part, rows in _pieces(batches):
        held = [*held[:1], (conv, part, rows)]
    if held:
        flat = [[float(x) for row in steps.matrix(_runs(rows)) for x in row] for _, _, rows in held]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for _, p, _ in held], pa.int32()), pa.array([c for c, _, _ in held], pa.int64()), pa.array(flat)],
            ["part", "conv", "costs"],
        )


def _costs_behind(ends: list) -> list[tuple[int, object, list[float]]]:
    """For every piece of a conversation that lies in several partitions: the costs of what follows the piece."""
    out = []
    for conv, pieces in groupby(sorted(ends, key=lambda r: r.part), key=lambda r: r.conv):
        after, mine = ENDING, list(pieces)
        for r in reversed(mine if len(mine) > 1 else []):
            out.append((r.part, conv, [float(x) for x in after]))
            after = _then(tuple(tuple(r.costs[i : i + 4]) for i in range(0, 16, 4)), after)
    return out


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
FIELDS = ", ".join(["conv BIGINT", *[f"{c} BIGINT" for c in COUNTS], "audit STRING", "repaired_sha256 STRING"])
_RESULT = pa.schema([*[(c, pa.int64()) for c in ("conv", *COUNTS)], ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Repair:
    """Counts, edits and digest of one conversation, fed with its rows in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first = self.last = None
        self.turns, self.state, self.role = 0, START, None
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def say(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def insert(self) -> None:
        self.state = _NEXT[self.state]
        self.say(_NAMES[self.state], "")
        self.counts["cost"] += INSERT

    def add(self, rows: list[dict], steps: Steps) -> None:
        edits = steps.follow(_runs(rows), self.state, tuple(rows[0]["after"] or ENDING))
        for r in rows:
            if r["turn"] is not None and r["turn"] != self.last:
                self.first = r["turn"] if self.first is None else self.first
                self.last, self.turns = r["turn"], self.turns + 1
            for copy in range(r["copies"]):
                self._turn(r, copy > 0, *next(edits))

    def _turn(self, r: dict, copy: bool, letters: str, after: int) -> None:
        initial = r["role"][:1]
        self.counts["illegal"] += self.role is not None and self.role + initial not in _LEGAL
        self.role = initial
        fault = "blank" if r["blank"] else "duplicate" if r["repeated"] or copy else "truncated" if r["cut"] else None
        if fault:
            self.counts[fault] += 1
        self.audit.append(letters)
        for _ in letters[:-1]:
            self.insert()
        self.state = after
        if letters[-1] == "D":
            self.counts["cost"] += DELETE
            return
        self.say(r["role"] if letters[-1] == "K" else _NAMES[after], r["text"])
        self.counts["cost"] += REROLE * (letters[-1] == "R") + CUT_OFF * (fault == "truncated")

    def result(self) -> dict:
        while self.state in (SYSTEM, USER):
            self.insert()
            self.audit.append("I")
        if self.turns:
            self.counts["gaps"] = self.last - self.first + 1 - self.turns
        return {**self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its pieces follow one another."""
    steps, out = Steps(), []
    for conv, pieces in groupby(_pieces(batches), key=lambda p: p[0]):
        repair = _Repair()
        for _, _, rows in pieces:
            repair.add(rows, steps)
        out.append({"conv": conv, **repair.result()})
        if len(out) == 1000:
            yield pa.RecordBatch.from_pylist(out, schema=_RESULT)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema=_RESULT)


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``id`` of every conversation of ``turns``, its faults, and the cheapest edits that repair it.

    A conversation is its rows by turn (nulls first), then role and text. The
    first that applies is a turn's fault: ``blank`` text, ``duplicate`` of an
    earlier turn's role and text, or ``truncated`` (no ``.``, ``!`` or ``?`` at
    its end). ``gaps`` counts turn numbers missing between the first and the
    last, ``illegal`` the neighbours whose roles do not follow one another.
    ``audit`` has a letter per edit: K keeps a turn, R gives it to the other
    side, D deletes it, I inserts an empty one. ``cost`` is what they add up to,
    and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    Null roles and texts count as one blank. Repeated rows are turns of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(" "))
    rows = turns.select(
        F.col(conv_col).cast("bigint").alias("conv"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        text.alias("text"),
    )
    # Equal rows are one row with a count, so they neither gather in one task nor tie in the order.
    rows = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    first = (
        rows.groupBy("conv", "role", "text").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1")
        .select(F.col("conv").alias("c"), F.col("role").alias("r"), F.col("text").alias("t"), "first")
    )
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    judged = rows.join(first, same, "left").select(
        "conv", "turn", "role", "text", "copies",
        (last == "").alias("blank"),
        (~last.isin(".", "!", "?")).alias("cut"),
        (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("repeated"),
    )
    ranged = in_ranges(judged, ["conv", "turn", "role", "text"]).withColumn("part", F.spark_partition_id())
    ends = ranged.drop("text").mapInArrow(_ends, "part INT, conv BIGINT, costs ARRAY<DOUBLE>").collect()  # two per partition
    spread = turns.sparkSession.createDataFrame(_costs_behind(ends), "p INT, c BIGINT, after ARRAY<DOUBLE>")
    placed = ranged.join(F.broadcast(spread), (F.col("part") == F.col("p")) & F.col("conv").eqNullSafe(F.col("c")), "left")
    placed = placed.drop("c")
    order = [F.col(c).asc_nulls_first() for c in ("conv", "part", "turn", "role", "text")]
    whole = placed.filter("p IS NULL").mapInArrow(_repaired, FIELDS)
    long = placed.filter("p IS NOT NULL").repartition("conv").sortWithinPartitions(*order).mapInArrow(_repaired, FIELDS)
    return whole.unionByName(long).withColumnRenamed("conv", "id")
