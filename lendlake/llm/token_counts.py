"""Token counts of texts without encoding them, over a trie of their words.

The distinct words of a batch form a trie in which words that start alike share the
search for their best segmentation; each word's end holds its count, and a text's
count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.pieces import Pieces
from lendlake.llm.sentencepiece_viterbi import encode_stream
from lendlake.llm.word_trie import LONGEST_WORD, PieceTable, WordTrie


def count_words(words: set[str], pieces: Pieces) -> dict[str, int]:
    """The number of tokens of each distinct segment (given without its first space).

    Segments of over LONGEST_WORD characters would make the trie deep for a few words,
    and are searched one by one.
    """
    short = [" " + w for w in words if len(w) < LONGEST_WORD]
    counts = {w[1:]: n for w, n in WordTrie(short, pieces).token_counts().items()}
    return counts | {w: sum(1 for _ in encode_stream(" " + w, pieces)) for w in words if len(w) >= LONGEST_WORD}


def count_tokens(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and n_tokens, the tokens of the whole text; 0 for null."""
    pieces.table(PieceTable.of)  # made here once, not by every worker
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for b in batches:
            for i in range(0, len(b), 4000):
                texts = b.column("text")[i : i + 4000]
                words: set[str] = set()
                for t in texts:
                    words.update(p.segments(t.as_py() or ""))
                known = count_words(words, p)
                n = [sum(map(known.__getitem__, p.segments(t.as_py() or ""))) for t in texts]
                yield pa.RecordBatch.from_arrays([b.column("id")[i : i + 4000], pa.array(n, pa.int64())], ["id", "n_tokens"])

    kind = kept.schema["id"].dataType.simpleString()
    return kept.mapInArrow(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
