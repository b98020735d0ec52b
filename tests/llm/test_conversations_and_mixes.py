"""Turn repair, shared beginnings and source mixes on small rows.  All turns and texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import turn_repair
from lendlake.llm.prefix_trie import DoubleArray, shared_beginnings
from lendlake.llm.source_mixing import mix_sources
from lendlake.llm.turn_repair import repair_turns, summarise_repairs

TURNS = "conv_id long, turn long, role string, text string, conv string, digest int, seat int"


def turns(spark, *rows):
    """Turns with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], TURNS)


def edits(spark, df):
    return {r["conv_id"]: (r["audit"], r["cost"], r["gaps"]) for r in summarise_repairs(repair_turns(df)).collect()}


def test_cheapest_edits(spark):
    got = edits(spark, turns(
        spark, (1, 0, "system", "S."), (1, 1, "user", "Q?"), (1, 2, "assistant", "A."),
        (2, 0, "user", "Q?"), (2, 3, "user", "More?"),
        (3, 0, "user", " \n"), (3, 1, "user", "Q?"), (3, 1, "user", "Q?"), (3, 2, "tool", "cut off"),
        (4, None, None, None), (None, 0, "user", "Q?"), (5, 0, "system", "S."),
    ))
    assert got == {
        1: ("KKK", 0, 0), 2: ("KR", 2, 2), 3: ("DKDR", 9, 0), 4: ("D", 3, 0), None: ("KI", 2, 0), 5: ("D", 3, 0),
    }
    assert repair_turns(turns(spark)).count() == 0
    assert summarise_repairs(repair_turns(turns(spark))).count() == 0


def test_repaired_turns_alternate(spark):
    df = turns(spark, (1, 0, "assistant", "Hello."), (1, 1, "user", "Q?"), (1, 2, "user", "Q?"))
    got = [(r["turn"], r["fault"], r["edit"], r["new_role"]) for r in repair_turns(df).collect()]
    assert [role for *_, role in got if role] in (["user", "assistant"], ["user", "assistant"] * 2)
    assert got[-1][:3] == (2, "duplicate", "D") or got[-1][2] == "I"


def test_long_runs_equal_turn_by_turn_costs():
    def step_by_step(symbols):
        after = turn_repair.END_COST
        for s in reversed(symbols):
            after = turn_repair._costs_before(turn_repair._power(s, 0), after)
        return after

    rng = random.Random(5)
    for _ in range(50):
        symbols = "".join(rng.choice("suaoSUAObd") * rng.randint(1, 70) for _ in range(4))
        whole = turn_repair._costs_before(turn_repair.block_costs(symbols), turn_repair.END_COST)
        assert whole == step_by_step(symbols)
        found, state = turn_repair.block_edits(symbols, 0, turn_repair.END_COST)
        assert sum(e != "I" for e in found) == len(symbols)


@pytest.mark.parametrize("bits", [0, 2])
def test_a_conversation_in_many_blocks_is_repaired_as_one(spark, monkeypatch, bits):
    rng = random.Random(7)
    df = turns(spark, *((c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["", "a.", "b", f"{t}."]))
                        for c, t in product(range(3), range(60))))
    whole = summarise_repairs(repair_turns(df)).collect()
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", bits)
    assert sorted(summarise_repairs(repair_turns(df)).collect()) == sorted(whole)


def test_children_are_found_in_the_packed_trie():
    rng = np.random.default_rng(3)
    trie, nodes = DoubleArray(2), np.array([0, 1])
    for _ in range(5):
        pairs = np.unique(np.stack([rng.choice(nodes, 400), rng.integers(0, 300, 400)]), axis=1)
        trie.add_children(*pairs)
        nodes = trie.child(*pairs)
        assert len(set(nodes)) == len(nodes)


def test_long_and_common_beginnings(spark):
    """Two conversations part after 150 turns; a third is their first 70 turns, a fourth has none."""
    rows = [(c, t, "user", f"w{t if t < 150 else t * c} x") for c in (1, 2) for t in range(160)]
    rows += [(3, t, "user", f"w{t} x") for t in range(70)] + [(None, 1, "user", "left out")]
    ids = turns(spark, (3, 0, None, None), (4, 0, None, None))
    got = {(r["conv_id"], r["depth"]): r for r in shared_beginnings(turns(spark, *rows), ids).collect()}
    assert len(got) == 1 + 150 + 2 * 10
    root, fork, leaf = got[1, 0], got[1, 150], got[2, 160]
    assert (root["parent_conv_id"], root["n_convs"], root["n_children"], root["n_leaves"]) == (None, 4, 1, 2)
    assert root["saved_tokens"] == 2 * (70 * 2 + 80)
    assert (fork["n_convs"], fork["n_children"], fork["n_leaves"], fork["saved_tokens"]) == (2, 2, 2, 2)
    assert (leaf["parent_conv_id"], leaf["n_leaves"], leaf["saved_tokens"]) == (2, 1, 0)
    assert got[2, 151]["parent_conv_id"] == 1
    assert shared_beginnings(turns(spark)).count() == 0


def test_nulls_and_repeated_rows_are_turns(spark):
    got = shared_beginnings(turns(spark, (1, None, None, None), (1, None, None, None), (2, 0, "", "")))
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in got.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]


DOCS = "doc_id long, source string, text string, size string, target int, place int"


def documents(spark, *rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCS)


def test_sources_end_on_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "abc"[i % 3], "w " * rng.randint(0, 50)) for i in range(300)] + [(1, "abc"[1], "one two")] * 2
    rows += [(None, None, "null has a source of its own"), (301, "c", None), (302, "c", " \n"), (303, "d", "no weight")]
    weights = spark.createDataFrame([("a", 1), ("b", 3), ("c", 2), (None, 50)], "source string, weight int")
    docs = documents(spark, *rows)
    got = mix_sources(docs, weights).collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert targets[None] == 3 * 7 and targets["d"] == 0
    assert targets["b"] / targets["a"] == pytest.approx(3) and sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r["taken"] for r in got if r["source"] == source) == round(target)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert sorted(map(str, mix_sources(docs.orderBy(F.rand(3)), weights).collect())) == sorted(map(str, got))


def test_the_mix_holds_its_shares_from_the_start(spark):
    docs = documents(spark, *((i, "ab"[i % 2], "w " * 10) for i in range(400)))
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    got = mix_sources(docs, weights, budget=400).collect()
    copies = sorted((c["offset"], c["words"]) for r in got for c in r["copies"])
    assert [o for o, _ in copies] == list(range(0, 400, 10)) and sum(w for _, w in copies) == 400
    assert sum(r["taken"] for r in got if r["source"] == "a") == pytest.approx(300, abs=10)


def test_no_documents_no_mix(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_sources(documents(spark), weights).count() == 0
    blank = mix_sources(documents(spark, (1, "a", " "), (2, "a", None)), weights).collect()
    assert [r["taken"] for r in blank] == [0, 0]
