"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

Words are runs of bytes other than the six ASCII white space characters
(0x20, 0x09 to 0x0D).  A batch is cut into slices of about a megabyte, so memory
follows the slice size or the single longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (an invertible finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Slice:
    """Consecutive texts of a batch: their bytes, and each text's bounds in them."""

    first: int
    buf: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        n = len(self.buf)
        inside = ~IS_SPACE[self.buf]
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | edge[:n]))
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first_word = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.first_word)
        self.text_of_word = np.repeat(np.arange(len(self.bounds) - 1), self.n_words)

    def totals(self, marks: np.ndarray) -> np.ndarray:
        """Per text, the number of marked bytes."""
        running = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(running[self.bounds])

    def hashes(self, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """For each (starts, ends), 64-bit hashes of those byte ranges; equal bytes, equal hash."""
        running = np.zeros(len(self.buf) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.buf] * _powers(len(self.buf), _BASE), out=running[1:])
        back = _powers(len(self.buf) + 1, pow(_BASE, -1, 1 << 64))
        return [mix((running[e] - running[s]) * back[s] + (e - s).astype(np.uint64)) for s, e in spans]


def slices(texts: pa.Array, lower: bool = False) -> Iterator[Slice]:
    """Cut a string column into slices; null texts count as empty.

    lower turns A-Z into a-z and leaves every other character as it is.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        buf = data[offsets[first] : offsets[last]]
        if lower:
            buf = np.where((buf >= 65) & (buf <= 90), buf + np.uint8(32), buf)
        yield Slice(first, buf, offsets[first : last + 1] - offsets[first])
        first = last
