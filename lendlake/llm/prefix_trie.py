"""The tree of beginnings that conversations share, and what sharing them saves.

A node is a sequence of turns that some conversation starts with.  Conversations, cut into
pieces of bounded length, are sorted by their turns, so that neighbours share beginnings.
Each batch of neighbours becomes a trie in two arrays over dense turn numbers: the child of
node n by turn t sits at BASE[n] + t, and CHECK there names n.  Walking the batch through
its trie adds up its nodes; nodes that several batches share, the upper ones, are then merged
over the whole table.

A node belongs to the smallest conversation through it, which makes the nodes of a
conversation the lower end of its path.  A subtree's total is therefore the sum, over the
conversations through its top, of the nodes that each has below: one more walk instead of
one join per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.source_mixing import word_count
from lendlake.llm.storage import stored, stored_in_order, with_totals_before

#: Turns of a conversation that are walked in one go.
PIECE = 64

FREE, ROOT = -1, -2


class DoubleArray:
    """A trie packed into BASE and CHECK."""

    def __init__(self, roots: int) -> None:
        self.base, self.check = np.zeros(2 * roots + 64, np.int64), np.full(2 * roots + 64, FREE)
        self.check[:roots] = ROOT
        self.low = self.end = roots  # all below low is taken, all from end on is free

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE)])

    def _base_for(self, turns: np.ndarray) -> int:
        """The first base at which all of a node's children fall on free slots."""
        reach, at, window = turns - turns[0], self.low, 256
        if len(turns) > window:
            return self.end - turns[0]
        while True:
            self._reserve(at + window + reach[-1] + 1)
            free = at + np.flatnonzero(self.check[at : at + window] == FREE)
            fits = free[(self.check[free[:, None] + reach] == FREE).all(1)]
            if len(fits):
                return fits[0] - turns[0]
            at, window = at + window, min(2 * window, 4096)

    def add_children(self, parent: np.ndarray, turn: np.ndarray) -> None:
        """Place the children of nodes that have none yet, given sorted by parent and turn."""
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        n = np.diff(first, append=len(parent))
        for i, k in zip(first[n > 1], n[n > 1]):
            base = self._base_for(turn[i : i + k])
            slots = base + turn[i : i + k]
            self._reserve(slots[-1] + 1)
            self.base[parent[i]], self.check[slots] = base, parent[i]
            self.end = max(self.end, slots[-1] + 1)
        only = first[n == 1]  # an only child takes the next free slot
        self._reserve(self.end + len(only))
        slots = self.low + np.flatnonzero(self.check[self.low : self.end + len(only)] == FREE)[: len(only)]
        self.base[parent[only]], self.check[slots] = slots - turn[only], parent[only]
        if len(only):
            self.low, self.end = slots[-1] + 1, max(self.end, slots[-1] + 1)

    def child(self, node: np.ndarray, turn: np.ndarray) -> np.ndarray:
        slot = self.base[node] + turn
        assert (self.check[slot] == node).all()
        return slot


def _dense(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Number equal rows alike, in order of first appearance."""
    same = np.zeros(len(columns[0]), np.int64)
    for c in columns:
        rank = np.unique(c, return_inverse=True)[1]
        same = np.unique(same * (len(c) + 1) + rank, return_inverse=True)[1]
    _, first, same = np.unique(same, return_index=True, return_inverse=True)
    place = np.empty(len(first), np.int64)
    place[np.argsort(first)] = np.arange(len(first))
    return place[same], len(first)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the paths of each batch into a trie and add up what passes through its nodes.

    A path starts at the node a, b and has one (a, b, words) per turn; a and b of a node are the
    exclusive or of those of its turns.
    """
    for batch in batches:
        conv, depth, a, b, one, two = (batch[c].to_numpy() for c in ("conv", "depth", "a", "b", "one", "two"))
        length = np.asarray(batch["turns"].value_lengths())
        turns = batch["turns"].flatten()
        turn_a, turn_b, words = (turns.field(i).to_numpy() for i in range(3))
        start = np.concatenate([[0], np.cumsum(length)])[:-1]
        level = np.arange(len(words)) - np.repeat(start, length)
        by_level = np.argsort(level, kind="stable")
        code = np.empty(len(words), np.int64)
        code[by_level], n_codes = _dense(turn_a[by_level], turn_b[by_level])
        at, n_roots = _dense(a, b)
        trie, nodes = DoubleArray(n_roots), []

        def found(rows: np.ndarray, deeper: int, parent_a: np.ndarray, parent_b: np.ndarray, last_words: np.ndarray) -> None:
            _, first, node = np.unique(at[rows], return_index=True, return_inverse=True)
            sums = np.zeros((2, len(first)), np.int64)
            least = np.full(len(first), np.iinfo(np.int64).max)
            np.add.at(sums[0], node, one[rows])
            np.add.at(sums[1], node, two[rows])
            np.minimum.at(least, node, conv[rows])
            top = rows[first]
            nodes.append((a[top], b[top], parent_a[first], parent_b[first], depth[top] + deeper, last_words[first], least, *sums))

        a, b = a.copy(), b.copy()
        if len(tops := np.flatnonzero(depth == 0)):
            none = np.zeros(len(tops), np.int64)
            found(tops, 0, none, none, none)
        for k in range(length.max(initial=0)):
            rows = np.flatnonzero(length > k)
            turn = start[rows] + k
            trie.add_children(*np.divmod(np.unique(at[rows] * n_codes + code[turn]), n_codes))
            at[rows] = trie.child(at[rows], code[turn])
            parent_a, parent_b = a[rows], b[rows]
            a[rows] ^= turn_a[turn]
            b[rows] ^= turn_b[turn]
            found(rows, k + 1, parent_a, parent_b, words[turn])
        columns = [np.concatenate(c) for c in zip(*nodes)] if nodes else [np.zeros(0, np.int64)] * 9
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in NODE.split(", ")])


NODE = "a long, b long, parent_a long, parent_b long, depth long, words long, conv long, one long, two long"


def _pieces(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Conversations in pieces of PIECE turns, each with the node it starts from, sorted by their turns."""
    digest = F.unhex(F.sha2(F.concat(F.col("role"), F.lit("\0"), F.col("text")), 256))
    short = turns.select("conv", "turn", "role", digest.alias("digest"), word_count(F.col("text")).alias("words"), F.lit(1).alias("n"))
    placed = with_totals_before(short, "trie-turns", ["conv"], ["turn", "role", "digest"], depth="n")
    placed = placed.select(
        "conv", "depth", (F.col("depth") / PIECE).cast("long").alias("piece"), "words",
        F.xxhash64("depth", "digest").alias("a"), F.xxhash64("digest", "depth", F.lit("b")).alias("b"),
    )
    steps = F.array_sort(F.collect_list(F.struct("depth", "a", "b", "words")))
    pieces = placed.groupBy("conv", "piece").agg(
        F.transform(steps, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words"))).alias("turns"),
        F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"),
    )
    before = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "conv", (F.col("piece") * PIECE).alias("depth"), "turns", "all_a", "all_b",
        *(F.coalesce(F.bit_xor(f"all_{c}").over(before), F.lit(0)).alias(c) for c in "ab"),
    )
    silent = ids.join(pieces.select("conv"), "conv", "left_anti").select(
        "conv", F.lit(0).cast("long").alias("depth"), F.array().cast(pieces.schema["turns"].dataType).alias("turns"),
        *(F.lit(0).cast("long").alias(c) for c in ("all_a", "all_b", "a", "b")),
    )
    return stored_in_order(pieces.unionByName(silent), "trie-pieces", "depth", "a", "b", "turns", "conv")


def _paths(pieces: DataFrame, turns: str, one: str, two: str) -> DataFrame:
    return pieces.selectExpr("conv", "depth", "a", "b", f"{turns} AS turns", f"{one} AS one", f"{two} AS two").mapInArrow(_walk, NODE)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's comma-joined ids, which come sorted by node and id."""
    node, digest = None, None
    shape = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (a, b):
                digest.update(b",%d" % conv)
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema=shape)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], schema=shape)


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per node of the tree of beginnings.

    turns has an integer key, turn, role and text; ids may name further conversations, which
    have no turns.  A node is named by its key, the smallest conversation that starts with it,
    and its depth, the number of its turns; the root has depth 0.  parent_ and the key's name
    give its parent's conversation.  n_convs counts the conversations that start with it,
    n_children the nodes one turn longer, n_leaves the nodes without children in its subtree,
    itself included.  saved_tokens is the number of words that need not be read again if each
    node of the subtree is read once.  ends_sha256 is the digest of the comma-joined ids of the
    conversations that end here.

    Turns are ordered by number with null first, then role, then a digest of role and text.
    Null roles and texts count as empty; rows without a key belong to no conversation and are
    left out; repeated rows are further turns.  Empty tables give an empty one, and other
    columns play no part.
    """
    empty = F.lit("")
    turns = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    named = turns.select("conv")
    named = named if ids is None else named.union(ids.where(F.col(key).isNotNull()).select(F.col(key).cast("long")))
    pieces = _pieces(turns, named.distinct())
    node = ["a", "b"]
    nodes = _paths(pieces, "turns", "1L", "0L").groupBy(*node).agg(
        *(F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "words", "conv")), F.sum("one").alias("n_convs")
    )
    nodes = stored(nodes, "trie-nodes")
    below = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(below, node, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaf": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("words"), "height": -F.col("depth"),
    })
    owned = stored(with_totals_before(nodes, "trie-owners", ["conv"], ["height"], leaves_below="leaf", saved_below="saved"), "trie-owned")
    # what a conversation owns counts for every node above that belongs to a smaller one
    totals = owned.groupBy("conv").agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).where("top > 0")
    above = pieces.join(totals, "conv").where("depth < top")
    above = _paths(above, f"slice(turns, 1, cast(least(top - 1 - depth, {PIECE}) AS int))", "leaves", "saved")
    above = above.groupBy(*node).agg(F.sum("one").alias("leaves_above"), F.sum("two").alias("saved_above"))
    ends = pieces.groupBy("conv").agg(F.bit_xor("all_a").alias("a"), F.bit_xor("all_b").alias("b")).select(*node, "conv")
    ends = ends.repartition(*node).sortWithinPartitions(*node, "conv").mapInArrow(_list_digests, "a long, b long, ends_sha256 string")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("parent"))
    full = owned.join(above, node, "left").join(ends, node, "left").join(parents, ["parent_a", "parent_b"], "left")
    return full.select(
        F.col("conv").alias(key), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias(f"parent_{key}"), "n_convs", "n_children",
        *((F.col(f"{c}_below") + F.col(own) + F.coalesce(f"{c}_above", F.lit(0))).alias(out)
          for c, own, out in (("leaves", "leaf", "n_leaves"), ("saved", "saved", "saved_tokens"))),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
