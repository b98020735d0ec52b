"""Repair the turns of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, the assistant last.  Every turn is one symbol, made of its role and its
fault.  The edits are found by dynamic programming over those symbols: what a turn does to
the costs of the four states a conversation can be in is a small min-plus matrix, and a run
of equal symbols is a power of it, put together from cached squares.  Runs, and blocks of
runs, are thus passed in one step to learn the costs behind them; only then are the edits of
each turn unrolled.

Turns are dealt to tasks in blocks of bounded size, whichever conversation they are of.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored, stored_in_order

WHITE = " \t\n\x0b\x0c\r"

#: A block has at most 2 to this power turns.
BLOCK_BITS = 14

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Symbols: b blank, d duplicate; else the role's first letter or o for other roles, a capital if truncated.
FAULTS = {"b": "blank", "d": "duplicate"} | dict.fromkeys("SUAO", "truncated")

# States: what stands before the next turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
AFTER_NEW = (USER, USER, ASSISTANT, USER)
#: What it costs to end here, and the edits that do it.
END_COST, END_EDITS = (0, 2 * INSERT_COST, INSERT_COST, 0), ("", "II", "I", "")

FAR = 1 << 60


def _options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that use up a turn."""
    found = [(DELETE, DELETE_COST, state)]
    if symbol not in "bd":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if (state, symbol.lower()) in KEPT:
            found.append((KEEP, extra, KEPT[state, symbol.lower()]))
        found.append((REROLE, REROLE_COST + extra, AFTER_NEW[state]))
    return found


def _product(first: tuple, second: tuple) -> tuple:
    """Min-plus product: the costs of one matrix, then the other."""
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*second)) for row in first)


def _costs_before(matrix: tuple, after: tuple) -> tuple:
    return tuple(min(a + b for a, b in zip(row, after)) for row in matrix)


@lru_cache(None)
def _power(symbol: str, k: int) -> tuple:
    """The costs from state to state over 2 to the power k turns of one symbol."""
    if k:
        return _product(_power(symbol, k - 1), _power(symbol, k - 1))
    rows = [[FAR] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, then in _options(symbol, state):
            rows[state][then] = min(rows[state][then], cost)
    for _ in range(3):  # turns inserted before this one
        rows = [[min(a, INSERT_COST + b) for a, b in zip(rows[s], rows[AFTER_NEW[s]])] for s in range(4)]
    return tuple(map(tuple, rows))


def _squares(n: int) -> list[int]:
    return [k for k in range(n.bit_length()) if n >> k & 1]


def _runs(symbols: str) -> list[tuple[str, int]]:
    return [(s, sum(1 for _ in run)) for s, run in groupby(symbols)]


def block_costs(symbols: str) -> tuple:
    """The costs from state to state over a whole block."""
    return reduce(_product, (_power(s, k) for s, n in _runs(symbols) for k in _squares(n)))


@lru_cache(1 << 12)
def _unrolled(symbol: str, k: int, state: int, after: tuple) -> tuple[str, int]:
    """The least of the cheapest edits over 2 to the power k turns, and the state they lead to."""
    if k:
        first, state = _unrolled(symbol, k - 1, state, _relative(_costs_before(_power(symbol, k - 1), after)))
        second, state = _unrolled(symbol, k - 1, state, after)
        return first + second, state
    before = _costs_before(_power(symbol, 0), after)
    ways = [(edit, then) for edit, cost, then in _options(symbol, state) if cost + after[then] == before[state]]
    if INSERT_COST + before[AFTER_NEW[state]] == before[state]:
        ways.append((INSERT, AFTER_NEW[state]))
    edit, then = min(ways)
    if edit != INSERT:
        return edit, then
    rest, then = _unrolled(symbol, 0, then, after)
    return edit + rest, then


def _relative(costs: tuple) -> tuple:
    return tuple(c - min(costs) for c in costs)


def block_edits(symbols: str, state: int, after: tuple) -> tuple[str, int]:
    """The edits of a block that is entered in a state and followed by these costs."""
    steps = []
    for symbol, n in reversed(_runs(symbols)):
        for k in _squares(n):
            steps.append((symbol, k, _relative(after)))
            after = _costs_before(_power(symbol, k), after)
    edits = []
    for symbol, k, then in reversed(steps):
        found, state = _unrolled(symbol, k, state, then)
        edits.append(found)
    return "".join(edits), state


def _add_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [[c for row in block_costs(s) for c in row] for s in batch["symbols"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["block"], pa.array(costs, pa.list_(pa.int64()))], ["conv", "block", "costs"])


def _costs_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation's blocks, the costs from each state to the conversation's end."""
    for batch in batches:
        out = []
        for blocks in batch["blocks"].to_pylist():
            after, found = END_COST, []
            for block in reversed(blocks):
                found.append({"block": block["block"], "after": after, "last": not found})
                costs = block["costs"]
                after = _costs_before([costs[i : i + 4] for i in range(0, 16, 4)], after)
            out.append(found)
        kind = pa.list_(pa.struct([("block", pa.int64()), ("after", pa.list_(pa.int64())), ("last", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([batch["conv"], pa.array(out, kind)], ["conv", "behind"])


def _add_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block from each state it may be entered in, and the states they lead to."""
    for batch in batches:
        edits, states = [], []
        for symbols, after, last in zip(*(batch[c].to_pylist() for c in ("symbols", "after", "last"))):
            ways = [block_edits(symbols, state, tuple(after)) for state in range(4)]
            edits.append([e + END_EDITS[s] * last for e, s in ways])
            states.append([s for _, s in ways])
        kept = batch.drop_columns(["after", "last"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(edits, pa.list_(pa.string())), pa.array(states, pa.list_(pa.int64()))], [*kept.schema.names, "edits", "states"]
        )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each block's edits and then its turns, in order; hold the edits not yet used, never the turns."""
    waiting: deque = deque()
    conv, state, last_role, edits, symbols = object(), START, None, iter(()), deque()
    for batch in batches:
        out = []

        def add(turn, role, text, fault, edit):
            nonlocal last_role
            new_role = role if edit == KEEP else None if edit == DELETE else "assistant" if last_role == "user" else "user"
            if edit != DELETE:
                last_role = "user" if new_role[:1] == "u" else new_role
            out.append((conv, turn, role, text, fault, edit, new_role))

        names = ("conv", "turn", "role", "text", "symbols", "edits", "states")
        for now, turn, role, text, block, ways, states in zip(*(batch[c].to_pylist() for c in names)):
            if now != conv:
                conv, state, last_role = now, START, None
            if block is not None:
                waiting.append((block, ways, states))
                continue
            if not symbols:
                block, ways, states = waiting.popleft()
                symbols, edits, state = deque(block), iter(ways[state]), states[state]
            while (edit := next(edits)) == INSERT:
                add(None, None, "", None, INSERT)
            add(turn, role, text, FAULTS.get(symbols.popleft()), edit)
            if not symbols:
                for edit in edits:
                    add(None, None, "", None, INSERT)
        columns = list(zip(*out)) or [()] * 7
        kinds = [batch.schema.field("conv").type, batch.schema.field("turn").type, *[pa.string()] * 5]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "turn", "role", "text", "fault", "edit", "new_role"]
        )


def _kind(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def repair_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """All turns in order with their faults and edits, and the turns that have to be added.

    turns has key, turn, role and text.  The result has those and: fault, the first that
    applies of blank (no visible character), duplicate (role and text occurred earlier in the
    conversation) and truncated (no full stop, question or exclamation mark at the end), else
    null; edit, K to keep the turn, R to give it new_role, D to delete it, I for a turn added
    with an empty text and no number; and new_role, the role in the repaired conversation,
    null for deleted turns.  Blank and duplicate turns are always deleted.  Of equally cheap
    repairs, the one whose edits come first in the alphabet is taken.

    The turns of a conversation come together in one partition, in order: by turn with null
    first, then role, then a digest of the text.  Null roles and texts count as empty, and a
    null key as a conversation of its own.  An empty table gives an empty one; other columns
    play no part.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = turns.select(F.col(key).alias("conv"), "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(end == "", "b").when(end.isin(".", "!", "?"), symbol).otherwise(F.upper(symbol))
    line = stored_in_order(turns.select("conv", "turn", "role", "digest", symbol.alias("symbol")), "turns", "conv", "turn", "role", "digest")
    first = line.groupBy("conv", "role", "digest").agg(F.min("seat").alias("seat")).select("seat", F.lit(True).alias("first"))
    line = line.join(first, "seat", "left").withColumn("symbol", F.when((F.col("symbol") == "b") | F.col("first"), F.col("symbol")).otherwise("d"))
    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seat", "symbol"))), lambda x: x["symbol"]), "")
    blocks = stored(
        line.groupBy("conv", F.shiftright("seat", BLOCK_BITS).alias("block")).agg(
            *(F.min_by(c, "seat").alias(c) for c in ("turn", "role", "digest")), symbols.alias("symbols")
        ), "turn-blocks",
    )
    conv = f"conv {_kind(turns, 'conv')}"
    costs = blocks.select("conv", "block", "symbols").mapInArrow(_add_costs, f"{conv}, block long, costs array<long>")
    costs = costs.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
    behind = costs.mapInArrow(_costs_behind, f"{conv}, behind array<struct<block: long, after: array<long>, last: boolean>>")
    behind = behind.select(F.col("conv").alias("of"), F.inline("behind").alias("at", "after", "last"))
    planned = blocks.join(behind, F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")
    shape = f"{conv}, block long, turn {_kind(turns, 'turn')}, role string, digest binary, symbols string, edits array<string>, states array<long>"
    planned = planned.select("conv", "block", "turn", "role", "digest", "symbols", "after", "last").mapInArrow(_add_edits, shape)
    together = turns.unionByName(planned, allowMissingColumns=True).repartition("conv")
    together = together.sortWithinPartitions("conv", "turn", "role", "digest", F.col("block").asc_nulls_last())
    shape = f"{conv}, turn {_kind(turns, 'turn')}, role string, text string, fault string, edit string, new_role string"
    return together.drop("digest", "block").mapInArrow(_apply, shape).withColumnRenamed("conv", key)


#: Initials of turns that may follow each other.
LEGAL_PAIRS = {"su", "ua", "au"}
COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv: object) -> None:
        self.conv, self.first, self.turn, self.numbers = conv, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.initial, self.audit, self.digest, self.begun = None, [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        if edit != INSERT:
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.numbers = turn, self.numbers + 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in LEGAL_PAIRS
            self.initial = role[:1]
            if fault:
                self.faults[fault] += 1
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        self.audit.append(edit)
        if edit != DELETE:
            self.digest.update(f"{'\n' * self.begun}{new_role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, kind = None, pa.null()

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["conv", *(c.split()[0] for c in REPORT.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        done, kind = [], batch["conv"].type
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or conv != report.conv:
                done += [report.row()] if report else []
                report = _Report(conv)
            report.add(*turn)
        if done:
            yield out(done)
    if report:
        yield out([report.row()])


def summarise_repairs(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation from the result of repair_turns, whose order it relies on.

    gaps counts the turn numbers missing between the first and the last, null ones left out;
    blank, duplicate and truncated the faults; illegal the neighbouring turns whose roles may
    not follow each other, before the repair.  cost is that of the edits, audit lists them,
    and repaired_sha256 is the digest of the repaired conversation as lines of role:text.
    Conversations without turns have no row.
    """
    columns = repaired.select(F.col(key).alias("conv"), F.col("turn").cast("long"), "role", "text", "fault", "edit", "new_role")
    return columns.mapInArrow(_reports, f"conv {_kind(repaired, key)}, {REPORT}").withColumnRenamed("conv", key)
