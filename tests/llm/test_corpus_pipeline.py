"""The stages of the training corpus on repeated rows and missing ids.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(["river", "stone", "walks", "under", "seven", "cloud", "paper", "green"], k=n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def _kept(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_language_identification_keeps_repeated_rows_and_rows_without_id(spark):
    rows = [(1, _text(1))] * 3 + [(None, _text(2))] * 2 + [(4, None), (5, "12 !")]
    assert _kept(corpus_pipeline.identify_language(spark, _docs(spark, rows), "")) == Counter(rows[:5])


def test_one_document_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = map(_text, range(4))
    rows = [(1, a)] * 3 + [(2, a), (None, a)] + [(None, b)] * 2 + [(1, c), (0, c), (None, d)]
    assert _kept(corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), "")) == Counter([(1, a), (None, b), (0, c), (None, d)])


def test_benchmark_passages_are_dropped_by_row(spark, tmp_path):
    passage, other = _text(5, 20), _text(6)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, passage), (1, passage), (1, other), (None, other), (None, other)]
    assert _kept(corpus_pipeline.drop_benchmark_passages(spark, _docs(spark, rows), str(tmp_path))) == Counter(rows[2:])


def test_stages_hand_on_columns_whatever_their_names(spark, tmp_path):
    passage = _text(5, 20)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, _text(1)), (2, _text(2)), (3, None)]
    extra = {"score": "a", "lang_pred": "b", "row_key": "c", "component_id": "d", "n_hit": "e", "id": "f", "words": "g", "line": "h"}
    docs = _docs(spark, rows).withColumns({c: F.lit(x) for c, x in extra.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        kept = got.collect()
        assert {r["doc_id"] for r in kept} >= {1, 2} and all(r[c] == x for r in kept for c, x in extra.items()), name
    _, encode = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"]: r["restored"] for r in encode(spark, docs, "").collect()} == {1: True, 2: True, 3: None}


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _docs(spark, []), str(tmp_path)).count() == 0
