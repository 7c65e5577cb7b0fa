"""SentencePiece ids of texts of any length, by a streaming Viterbi search.

The models in use merge pieces by rank (BPE). Such a segmentation can be found
from left to right: it is valid exactly if every two neighbouring pieces stay
apart when merged on their own. The search keeps, for every end position, the
one piece that ends a valid path there, with its start as back pointer. A
piece has a bounded length, so only the last positions can still be extended;
as soon as the paths to all of them run through one boundary, the ids before
it are final and leave the window.

No piece goes on past a word into the next space, so all paths meet before
every space. Words are therefore searched separately and remembered. The path to
the end of a word is the path to one of its starts and one more piece, so a word
is searched from its end, only back to a start that is remembered.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
REMEMBERED = 200_000
_COMMIT_EVERY = 64
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(eq=False)
class PieceModel:
    """Pieces with their merge scores, and the ids of single bytes. Models of one `key` are equal."""

    key: str
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes] = field(repr=False)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceModel) and self.key == other.key

    def __hash__(self) -> int:
        return hash(self.key)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece BPE model with byte fallback and identity normalisation."""
        source = SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, texts = {}, {}, [0] * 256, []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                texts.append(b"")
            else:
                ids[piece], scores[piece] = i, source.get_score(i)
                texts.append(piece.replace(SPACE, " ").encode())
        return cls(sha256(source.serialized_model_proto()).hexdigest(), ids, scores, byte_ids, texts)


def halves(model: PieceModel, piece: str) -> tuple[str, str] | None:
    """The two parts whose merge makes a piece last; None if merging never makes it."""
    parts = list(piece)
    while len(parts) > 2:
        scored = [(-model.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in model.scores]
        if not scored:
            return None
        at = min(scored)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if piece in model.scores else None


class Words(dict):
    """The ids of words and of their starts as packed integers, searched when first asked for.

    Holds at most two generations of `REMEMBERED` words; a full one replaces
    the one before it. Long words are searched anew each time.
    """

    def __init__(self, search: Callable[[str], bytes]):
        self.search, self.older = search, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.search(word)
        if len(word) <= _COMMIT_EVERY:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class Encoder:
    """Encodes texts with one model; keeps the words and piece pairs seen lately."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.ids), default=1)
        self.known = {piece: piece for piece in model.ids}
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in model.ids.items()}
        self.unpacked = {packed: piece for piece, packed in self.packed.items()}
        self.lengths = self._lengths()
        self.edge = cache(self._edge)
        self.apart = lru_cache(REMEMBERED)(self._apart)
        self.words = Words(self._word)
        self.words_end = not any(SPACE in piece.lstrip(SPACE) for piece in model.ids)

    def _lengths(self) -> dict[str, list[int]]:
        """The lengths that a piece can have by its last three characters, longest first; 2 is always one."""
        found = defaultdict(lambda: {2})
        for piece in self.model.ids:
            if len(piece) > 2:
                found[piece[-3:]].add(len(piece))
        return {end: sorted(lengths, reverse=True) for end, lengths in found.items()}

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """What stands at one end of a piece while it is merged, and the score that ends each state.

        `side` is 0 for its start and 1 for its end. None if merging never makes the piece.
        """
        states = [(piece, -math.inf)]
        while len(states[-1][0]) > 1:
            whole = states[-1][0]
            parts = halves(self.model, whole)
            if parts is None:
                return None
            states.append((parts[side], self.model.scores[whole]))
        return states[::-1]

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are made before anything merges across their boundary."""
        ends, starts = self.edge(left, 1) if left else [("", -math.inf)], self.edge(right, 0)
        if ends is None or starts is None:
            return False
        i = j = 0
        while True:
            (end, left_score), (start, right_score) = ends[i], starts[j]
            across = self.model.scores.get(end + start) if end else None
            if across is not None and across > left_score and across >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> Iterator[int]:
        """The ids of a text, each given out as soon as no path can change it."""
        known, apart, longest = self.known.get, self.apart, self.longest
        pieces, final = [""], 0
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(final, end - longest) - 1, -1):
                piece = known(text[start:end]) or (text[start] if start == end - 1 else None)
                if piece and apart(pieces[start - final], piece):
                    pieces.append(piece)
                    break
            if len(pieces) > longest + _COMMIT_EVERY:
                boundary = self._meeting(pieces)
                yield from self._ids(pieces, boundary)
                del pieces[:boundary]
                final += boundary
        yield from self._ids(pieces, len(pieces) - 1)

    def _word(self, word: str) -> bytes:
        """The packed ids of a word: those of one of its starts, and the one piece that may follow them up to its end."""
        if len(word) > _COMMIT_EVERY:
            return array("i", self.search(word)).tobytes()
        if not word:
            return b""
        for length in self.lengths.get(word[-3:], (2,)):
            piece = self.known.get(word[-length:])
            if piece:
                before = self.words[word[:-length]]
                if self.apart(self.unpacked.get(before[-4:], word[-length - 1 : -length]), piece):
                    return before + self.packed[piece]
        last = word[-1]
        return self.words[word[:-1]] + (self.packed.get(last) or array("i", self._ids(["", last], 1)).tobytes())

    def _meeting(self, pieces: list[str]) -> int:
        """The last boundary that all paths which can still be extended run through."""
        open_ends = set(range(len(pieces) - self.longest, len(pieces)))
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(last - len(pieces[last]))
        return open_ends.pop()

    def _ids(self, pieces: list[str], end: int) -> Iterator[int]:
        """The ids on the path to `end`, which starts after the first position."""
        path = []
        while end > 0:
            path.append(pieces[end])
            end -= len(pieces[end])
        for piece in reversed(path):
            if piece in self.model.ids:
                yield self.model.ids[piece]
            else:
                yield from (self.model.byte_ids[b] for b in piece.encode("utf-8", "replace"))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the model's own library gives them."""
        if not text:
            return np.empty(0, np.int32)
        if not self.words_end:
            return np.fromiter(self.search(SPACE + text.replace(" ", SPACE)), np.int32)
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            words = _SEGMENT.findall(SPACE + text.replace(" ", SPACE))
        else:
            words = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)


def decode(model: PieceModel, ids: np.ndarray | list[int]) -> str:
    """The text of ids: byte runs are joined as UTF-8, and the first space is dropped."""
    data = b"".join(map(model.texts.__getitem__, np.asarray(ids, np.int32).tolist()))
    return data.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def _encoder(model: PieceModel) -> Encoder:
    """One encoder per worker process, so that later tasks find its words."""
    return Encoder(model)


def encode_column(text: Column, model: PieceModel) -> Column:
    """Piece ids of a text column as array<int>; null stays null, an empty text has none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model)
        for texts in batches:
            yield pd.Series([None if t is None else encoder.encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_column(ids: Column, model: PieceModel) -> Column:
    """The text of an array<int> column of piece ids; null stays null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else decode(model, r) for r in rows], dtype=object)

    return decoded(ids)
