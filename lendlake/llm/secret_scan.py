"""Secret scan: credentials by their form, and random strings by their token count.

A byte-pair vocabulary learned on ordinary text needs few tokens for words and
many for random strings, so a low number of characters per token exposes keys that
no pattern knows.  Digests and identifiers are random as well but not secret, and
are left out of this test by their form.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Digests of common lengths (128 to 512 bits, in hexadecimal), UUIDs, and plain numbers with separators.
_KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9_+/=-]+)", re.IGNORECASE | re.ASCII
)

#: How a byte-level vocabulary of this family splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, object] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a vocabulary file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def _encoding(ranks: dict[bytes, int]):
    """The encoder for these ranks, built once per worker."""
    import tiktoken

    name = hashlib.sha256(b"".join(ranks)).hexdigest()
    if name not in _encodings:
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def looks_random(text: str, encode, max_chars_per_token: float) -> bool:
    """A mixed string of letters and digits that the vocabulary can hardly shorten."""
    if _KNOWN.fullmatch(text) or not re.search("[0-9]", text) or not re.search("[A-Za-z]", text):
        return False
    return len(text) <= max_chars_per_token * len(encode(text))


def find_secrets(text: str, encode, max_chars_per_token: float = 2.0) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each find, in order of start and then of KINDS; ends are exclusive."""
    found = []
    if any(w in text for w in _WORDS) or any(w in text.lower() for w in _WORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    plain, reach = deque(sorted((a, b) for a, b, _ in found)), 0
    for m in _RANDOM.finditer(text):
        while plain and plain[0][0] < m.end():
            reach = max(reach, plain.popleft()[1])
        if reach <= m.start() and looks_random(m[0], encode, max_chars_per_token):
            found.append((m.start(), m.end(), "random"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", max_chars_per_token: float = 2.0) -> DataFrame:
    """One row per input row: id and spans, an array of (start, end, kind) in code points.

    Every kind but `random` is a fixed pattern; `random` spans never overlap those.
    A null text counts as empty and has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = kept.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(shared.value).encode_ordinary
        for b in batches:
            spans = [
                [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t.as_py() or "", encode, max_chars_per_token)]
                for t in b.column("text")
            ]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(spans, span)], ["id", "spans"])

    out = kept.mapInArrow(search, f"id {kind}, spans array<struct<start: int, end: int, kind: string>>")
    return out.withColumnRenamed("id", id_col)
