"""Jobs over a folder of text tables: f(spark, folder) -> DataFrame.

Each reads its whole table (`documents` or `pages`), applies one operator of this
package with production settings and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    secret_scan,
    sentencepiece_viterbi,
    simhash,
    source_mixing,
    token_counts,
    url_filters,
)
from lendlake.llm import quality_rules as quality
from lendlake.llm.pieces import Pieces, read_model
from lendlake.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, a fixed minimum standard, and the learned rules' verdict.

    base_failed marks texts of under 20 words or with over 30% of their words in
    repeated windows.  kept is false for those and where a learned rule holds; rule
    numbers that rule.
    """
    stats = stored(quality.text_statistics(_table(spark, folder, "documents")), "statistics")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    rules = quality.learn_rules(stats.join(labels, "doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), quality.rule_column(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id its near-copies lead to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    held_out marks the documents that never serve as examples.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = language_id.learn(docs.where(~held_out), "doc_id")
    return language_id.identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans as text.

    vocabulary: a byte-pair rank file, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    ranks = secret_scan.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = secret_scan.scan(_table(spark, folder, "documents"), ranks)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


#: host, path, verdict
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's url under URL_RULES; other urls are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.apply_rules(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source, and how many went."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text", F.col("text").alias("before"))
    lines = {c: F.size(F.split(c, "\n", -1)) for c in ("before", "text")}
    gone = F.when(F.col("before").isNull() | (F.col("before") == F.col("text")), 0).when(F.col("text") == "", lines["before"])
    return line_dedup.drop_boilerplate(docs).select(
        "doc_id", "source", "text", gone.otherwise(lines["before"] - lines["text"]).alias("n_dropped")
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a text's words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words inside benchmark passages, the items they come from, and the verdict."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def piece_vocabulary(path: str | None = None) -> Pieces:
    """The pieces of a model file, by default piece_bpe_32k.model in TOKENIZER_DIR."""
    return read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, with a check that they decode to the same text."""
    return sentencepiece_viterbi.encode_and_restore(_table(spark, folder, "documents"), piece_vocabulary(model))


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), piece_vocabulary(model))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = lm_scoring.score_texts(docs, ~held_out)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Weights of the sources in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by SOURCE_WEIGHTS takes from each document, a document three times at most."""
    docs = _table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1)
    mixed = source_mixing.mix_sources(docs, docs.select("source").distinct().withColumn("weight", weight), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
