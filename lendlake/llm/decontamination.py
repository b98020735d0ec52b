"""Benchmark decontamination: passages of benchmark items inside documents.

An item is covered by windows of consecutive words, and a document that repeats a
whole window repeats each of its shingles.  So it is enough to look for one shingle
of every window, the one that documents use least; where it occurs, the window's place
in the document is known and the words there are compared.  Neighbouring windows
mostly share their rarest shingle and are compared together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored

SHINGLE = 3
#: A table of anchors is broadcast only if its rows hold no more text than this on average.
MEAN_BYTES = 400
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, a-z and characters beyond ASCII, A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    """A key of the size words from the 0-based place at."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(size)))


def _places(texts: DataFrame, size: int, *keep: str) -> DataFrame:
    """One row per word that starts a shingle: keep, place and shingle."""
    found = texts.select(*keep, "words", F.posexplode_outer("words").alias("place", "_word"))
    found = found.where(F.col("place") <= F.size("words") - size)
    return found.withColumn("shingle", _shingle(F.col("words"), F.col("place"), size))


def _around(words: Column, at: Column, window: int, size: int) -> tuple[Column, Column]:
    """Where the windows that hold the shingle at a place begin, and all their words."""
    left = F.greatest(at - (window - size), F.lit(0))
    return left, F.slice(words, left + 1, at - left + window)


def _anchors(items: DataFrame, docs: DataFrame, window: int, size: int, broadcast_rows: int) -> DataFrame:
    """(shingle, item, version, span, at, low, high, near_left, near): where to look for the windows low to high of an item.

    version is the same for equal ids and texts only.  near holds the item's words from near_left
    on, as far as these windows reach, so a long item's rows are no larger than a short one's.
    """
    near_left, near = _around(F.col("words"), F.col("place"), window, size)
    known = _places(items, size, "item", "version").select(
        "item", "version", F.size("words").alias("length"), F.col("place").alias("at"), "shingle", near_left.alias("near_left"), near.alias("near")
    )
    sought = _small(known.select("shingle").distinct(), broadcast_rows)
    uses = _places(docs, size).select("shingle").join(sought, "shingle").groupBy("shingle").agg(F.count("*").alias("uses"))
    span = F.least(F.col("length"), F.lit(window))
    first = F.greatest(F.col("at") + size - span, F.lit(0))
    last = F.least(F.col("at"), F.col("length") - span)
    places = known.join(uses, "shingle")  # a shingle that no document uses rules out all its windows below
    places = places.select("item", "version", span.alias("span"), "uses", "shingle", "at", F.explode(F.sequence(first, last)).alias("start"))
    best = places.groupBy("item", "version", "start", "span").agg(
        F.min(F.struct("uses", "shingle", "at")).alias("best"), F.count("*").alias("used")
    ).where(F.col("used") == F.col("span") - size + 1)
    best = best.groupBy("item", "version", "span", F.col("best.shingle").alias("shingle"), F.col("best.at").alias("at")).agg(
        F.min("start").alias("low"), F.max("start").alias("high")
    )
    return best.join(known.select("version", "at", "near_left", "near"), ["version", "at"])


def _small(df: DataFrame, most: int) -> DataFrame:
    """Mark a table for broadcasting if it has at most `most` rows; else Spark chooses the join."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def _covered(ranges: Column) -> Column:
    """The number of places in the union of (start, end) ranges, ends exclusive."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort(ranges), start,
        lambda x, r: F.struct(
            (x["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], x["end"]))).alias("n"),
            F.greatest(x["end"], r["end"]).alias("end"),
        ),
        lambda x: x["n"],
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, broadcast_rows: int = 200_000,
) -> DataFrame:
    """One row per input row: id, n_words, n_hit (words inside a benchmark window) and items.

    A window is `window` consecutive words of an item, or all words of a shorter one.
    Null and wordless texts have no words and no hits, wordless items no windows.
    items lists the ids of items with a window in the text, each once.  Texts are
    matched by content, so rows with equal ids or equal texts do not disturb each other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = stored(texts.select("id", F.md5("text").alias("key"), words_of(F.col("text")).alias("words")), "words")
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col).cast("string")).alias("words"))
    items = items.where(F.size("words") > 0).distinct().withColumn("version", F.md5(F.concat_ws(" ", F.col("item").cast("string"), F.lit("|"), "words")))
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(min(SHINGLE, window)))).distinct().collect()]
    found = None
    for size in sorted(sizes):
        of_size = items.where(F.least(F.size("words"), F.lit(min(SHINGLE, window))) == size)
        hits = _hits(texts, _anchors(of_size, texts, window, size, broadcast_rows), window, size, broadcast_rows)
        found = hits if found is None else found.union(hits)
    base = texts.select("id", "key", F.size("words").cast("long").alias("n_words"))
    if found is None:
        out = base.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast(f"array<{benchmark.schema[item_col].dataType.simpleString()}>")})
    else:
        found = found.groupBy("key").agg(
            _covered(F.flatten(F.collect_set("ranges"))).alias("n_hit"), F.collect_set("item").alias("items")
        )
        out = base.join(found, "key", "left").withColumns(
            {"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast(found.schema["items"].dataType))}
        )
    return out.select(F.col("id").alias(id_col), "n_words", "n_hit", "items")


def _hits(texts: DataFrame, anchors: DataFrame, window: int, size: int, broadcast_rows: int) -> DataFrame:
    """(key, item, ranges): the places of an item's windows in a text.

    A find carries only the words around it, so a long text with many finds stays small.
    """
    found = _places(texts, size, "key")
    anchors = stored(anchors, "anchors")
    rows, letters = anchors.agg(F.count("*"), F.sum(F.octet_length(F.array_join("near", " ")))).first()
    if rows <= broadcast_rows and (letters or 0) <= broadcast_rows * MEAN_BYTES:
        met = found.join(F.broadcast(anchors), "shingle")
    else:
        met = found.drop("words").join(anchors, "shingle").distinct().join(texts.select("key", "words").dropDuplicates(["key"]), "key")
    left, around = _around(F.col("words"), F.col("place"), window, size)
    met = met.select(
        "key", "item", "version", "span", "low", "high", "near_left", "near", left.alias("left"), around.alias("around"),
        (F.col("place") - F.col("at")).alias("begin"),
    )
    met = met.dropDuplicates(["key", "item", "version", "begin", "low"])
    inside, span = F.col("begin") - F.col("left"), F.col("span")
    same = F.filter(
        F.sequence("low", "high"),
        lambda s: (s + inside >= 0) & (s + inside + span <= F.size("around"))
        & (F.slice("around", F.greatest(s + inside, F.lit(0)) + 1, span) == F.slice("near", s - F.col("near_left") + 1, span)),
    )
    ranges = F.transform(same, lambda s: F.struct((s + F.col("begin")).alias("start"), (s + F.col("begin") + span).alias("end")))
    return met.select("key", "item", ranges.alias("ranges")).where(F.size("ranges") > 0)
