"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of `documents`; the last one returns their token ids.  run() applies them all
and stores every stage's result, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import decontamination, language_id, line_dedup, sentencepiece_viterbi, simhash
from lendlake.llm.jobs import contaminated, piece_vocabulary
from lendlake.llm.storage import stored

#: A text whose windows agree less than this on a language is not prose in one of them.
MIN_LANGUAGE_SCORE = 0.4


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key which equal rows share and others do not, in the order of doc_id with nulls last; returns its name too."""
    key = "row_key" + "_" * max(map(len, docs.columns))  # longer than any name that documents bring along
    return docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("hash"))), key


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; the others get the one recognised."""
    # Numbered names keep the documents' own columns apart from the verdict's.
    numbered = {c: f"column {i}" for i, c in enumerate(docs.columns)}
    found = language_id.identify(docs.toDF(*numbered.values()), language_id.learn(docs, "doc_id"), text_col=numbered["text"], carried=[*numbered.values()])
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn(numbered["lang"], F.col("lang_pred")).select(*numbered.values()).toDF(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that are boilerplate on their source, and documents that were nothing else."""
    cleaned = line_dedup.drop_boilerplate(docs, "source", "text").withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.where(F.trim("text") != "").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    keyed, key = _with_row_key(docs)
    found = simhash.near_duplicates(keyed.select(key, "text"), key, shingle=4, radius=4)
    first = found.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    keyed, key = _with_row_key(docs)
    found = decontamination.find_passages(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), key, window=13)
    return keyed.join(found.where(contaminated(F.col("n_hit"), F.col("n_words"))).select(key), key, "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with a check that they decode to its text."""
    return sentencepiece_viterbi.encode_and_restore(docs, piece_vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
