"""Vocabularies of text pieces with a score each, and the shortest paths over them."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

UNKNOWN_PENALTY = 10.0


@dataclass
class Pieces:
    """A vocabulary for choosing the segmentation with the highest total score.

    scores has each piece's log probability and ids its number, with spaces as
    spaces.  A character in no piece becomes its UTF-8 bytes, if the vocabulary has
    all 256 as pieces (byte_ids), else the one unknown piece.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int] = field(default_factory=list)
    unknown_id: int = 0
    _tables: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.scores), default=1)
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        #: Every start of a piece, with a score where it is a piece itself.
        self.starts: dict[str, float | None] = {p[:i]: None for p in self.scores for i in range(1, len(p))} | self.scores
        #: Pieces never run over the border between a word and the space after it: what
        #: stands between two such borders can be segmented on its own.
        self.splits = not any(re.search("[^ ] ", p) for p in self.scores)

    def segments(self, text: str) -> list[str]:
        """Cut a text where every segmentation has a border.

        A space belongs before the text and before each segment, and is left out here.
        """
        if not text or not self.splits:
            return [text] if text else []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [s[1:] for s in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def table(self, make):
        """What make() builds from this vocabulary, built once; a Python worker keeps it for its later tasks."""
        if make not in self._tables:
            self._tables[make] = make(self)
        return self._tables[make]

    def reach(self, text: str, end: int, open_starts: list[int], score) -> tuple[float, int, list[int]]:
        """The best way to the border `end`, one character after the last one settled.

        open_starts are the borders from which a piece may still be growing, in order;
        score has their best totals.  Returns the best total, the border before the last
        piece, and the borders still open.  Of equal totals the longer last piece wins.
        """
        best, back, still = -math.inf, end - 1, []
        starts = self.starts
        for s in (*open_starts, end - 1):
            piece = text[s:end]
            if piece in starts:
                still.append(s)
                own = starts[piece]
                if own is not None and score[s] + own > best:
                    best, back = score[s] + own, s
        if best == -math.inf:
            best = score[end - 1] + self.unknown_score
        return best, back, still

    def ids_of(self, piece: str) -> list[int]:
        """The ids of one step of a path: a piece, or a character that is none."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown_id]


def read_model(path: str) -> Pieces:
    """The pieces of a SentencePiece model file.

    A unigram model has log probabilities.  A byte-pair model only ranks its pieces, by
    how early they were merged; their probabilities then follow Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    own = {i: model.get_score(i) for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
    if all(s <= 0 and s == int(s) for s in own.values()):
        total = math.log(sum(1 / (r + 1) for r in range(n)))
        own = {i: -math.log(min(-s, n) + 1) - total for i, s in own.items()}
    text = {i: model.id_to_piece(i).replace("▁", " ") for i in own}
    in_bytes = {model.id_to_piece(i): i for i in range(n) if model.is_byte(i)}
    return Pieces(
        {text[i]: s for i, s in own.items()}, {text[i]: i for i in own},
        [in_bytes[f"<0x{b:02X}>"] for b in range(256)] if len(in_bytes) == 256 else [], model.unk_id(),
    )
