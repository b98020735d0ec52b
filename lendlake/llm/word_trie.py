"""Best segmentations of many distinct words at once, over a trie of them.

The best total to a node depends only on the characters above it, so words that
start alike share that work.  All nodes of one depth are computed together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendlake.llm.pieces import Pieces
from lendlake.llm.words import mix

LONGEST_WORD = 40
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


@dataclass(frozen=True)
class PieceTable:
    """Pieces by a 64-bit key, in two slot tables: a piece sits in one of its two slots."""

    keys: np.ndarray
    slots: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        half = np.uint64(1 << bits)
        return (keys >> np.uint64(64 - bits)).astype(np.intp), (half + (keys & (half - np.uint64(1)))).astype(np.intp)

    @classmethod
    def of(cls, pieces: Pieces) -> PieceTable:
        names = list(pieces.scores)
        keys = mix(np.array([_total(p) for p in names], np.uint64))
        bits = max(8, 4 + len(names).bit_length())
        a, b = (x.tolist() for x in cls.places(keys, bits))
        slots = [len(names)] * (2 << bits)
        for i in range(len(names)):  # a piece that finds its slot taken moves the other one to its second slot
            at, k = a[i], i
            for _ in range(500):
                k, slots[at] = slots[at], k
                if k == len(names):
                    break
                at = b[k] if at == a[k] else a[k]
            else:
                raise ValueError("the vocabulary does not fit its table")
        score = np.array([*pieces.scores.values(), -np.inf])
        return cls(np.append(keys, np.uint64(0)), np.array(slots), score, np.array([*(pieces.ids[p] for p in names), -1]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's piece, or the number of pieces where there is none."""
        a, b = self.places(keys, len(self.slots).bit_length() - 2)
        first, second = self.slots[a], self.slots[b]
        none = len(self.keys) - 1
        return np.where(self.keys[first] == keys, first, np.where(self.keys[second] == keys, second, none))


def _total(piece: str) -> int:
    """The number that stands for a piece's characters, the last one first."""
    total, power = 0, 1
    for c in reversed(piece):
        total += (ord(c) + 1) * power
        power = power * int(_STEP) % (1 << 64)
    return total % (1 << 64)


class WordTrie:
    """The trie of distinct words (each of 1 to LONGEST_WORD characters) and its best paths."""

    def __init__(self, words: list[str], pieces: Pieces) -> None:
        self.words = sorted(words)
        self.pieces, self.table = pieces, pieces.table(PieceTable.of)
        n = len(self.words)
        self.sizes = np.fromiter(map(len, self.words), np.intp, n)
        self.depth = int(self.sizes.max(initial=0))
        text = np.array(self.words, f"U{max(1, self.depth)}").view(np.uint32).reshape(n, max(1, self.depth))
        self.codes = codes = np.ascontiguousarray(text.T).astype(np.uint64)
        shared = np.zeros(n, np.intp)  # the characters that a word shares with the one before it
        alike = np.arange(n) > 0
        before = np.concatenate([[0], self.sizes[:-1]]) if n else self.sizes
        for d in range(self.depth):
            alike[1:] &= (codes[d, 1:] == codes[d, :-1]) & (d < self.sizes[1:]) & (d < before[1:])
            shared += alike
        self.node = np.zeros((self.depth + 1, n), np.int32)
        self.base = np.zeros(self.depth + 1, np.intp)
        score, tokens, piece, length = [np.zeros(1)], [np.zeros(1, np.int64)], [np.zeros(1, np.int32)], [np.zeros(1, np.int8)]
        for d in range(1, self.depth + 1):
            new = (shared < d) & (self.sizes >= d)
            self.node[d] = np.maximum(np.cumsum(new) - 1, 0)
            self.base[d] = self.base[d - 1] + len(score[-1])
            rows = np.flatnonzero(new)
            best, back = np.full(len(rows), -np.inf), np.ones(len(rows), np.int8)
            which = np.full(len(rows), len(self.table.keys) - 1, np.int32)
            total, power = np.zeros(len(rows), np.uint64), np.uint64(1)
            for size in range(1, min(d, pieces.longest) + 1):
                total += (codes[d - size][rows] + np.uint64(1)) * power
                power = np.multiply(power, _STEP)
                found = self.table.find(mix(total))
                reached = score[d - size][self.node[d - size][rows]] + self.table.scores[found]
                better = (reached >= best) & (reached > -np.inf)
                best[better], back[better], which[better] = reached[better], size, found[better]
            lost = best == -np.inf
            above = self.node[d - 1][rows[lost]]
            best[lost] = score[d - 1][above] + pieces.unknown_score
            c = codes[d - 1][rows]
            width = 1 + (c > 0x7F) + (c > 0x7FF).astype(np.int64) + (c > 0xFFFF) if pieces.byte_ids else np.ones(len(rows), np.int64)
            count = np.where(lost, width, 1)
            for size in np.unique(back):
                of = back == size
                count[of] += tokens[d - size][self.node[d - size][rows[of]]]
            score.append(best)
            tokens.append(count)
            piece.append(which)
            length.append(back)
        self._tokens, self._piece, self._length = map(np.concatenate, (tokens, piece, length))

    def _ends(self) -> np.ndarray:
        return self.base[self.sizes] + self.node[self.sizes, np.arange(len(self.words))]

    def token_counts(self) -> dict[str, int]:
        """The number of tokens of each word's best segmentation."""
        return dict(zip(self.words, self._tokens[self._ends()].tolist(), strict=True))

    def encoded(self) -> dict[str, bytes]:
        """The ids of each word as int32 bytes."""
        n = self._tokens[self._ends()]
        end = np.cumsum(n)
        out = np.zeros(int(n.sum()), np.int32)
        rows, at, place = np.arange(len(self.words)), self.sizes.copy(), end - 1
        while len(rows):
            node = self.base[at] + self.node[at, rows]
            ids = self.table.ids[self._piece[node]]
            out[place] = ids
            step = np.ones(len(rows), np.intp)
            none = np.flatnonzero(ids < 0)
            chars = self.codes[at[none] - 1, rows[none]]
            for c in np.unique(chars):
                of = none[chars == c]
                own = self.pieces.ids_of(chr(c))
                out[place[of][:, None] - np.arange(len(own))[::-1]] = own
                step[of] = len(own)
            at, place = at - self._length[node], place - step
            go = at > 0
            rows, at, place = rows[go], at[go], place[go]
        data = out.tobytes()
        spans = zip(self.words, ((end - n) * 4).tolist(), (end * 4).tolist(), strict=True)
        return {w: data[a:b] for w, a, b in spans}
