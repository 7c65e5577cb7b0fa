"""Find secrets in texts: fixed patterns and a linear-chain conditional random field.

The field labels every token (a run without white space) as the begin of a
secret, its inside, or outside. Its features are the shape of the token, the
shapes of both neighbours, the neighbours themselves where they are words that
often stand beside a secret, and how much of the file looks like code.

It learns from the tokens that the fixed patterns cover, in passages of a
bounded sample of texts. Alone, these would only teach the patterns again. So
the secrets also appear in other dress: made-up credentials of many kinds, with
or without a name, in place of the real ones; and harmless tokens that look
alike (addresses, dates, versions, file names) in place of ordinary words.

Tokens have few distinct shapes, so a text becomes a row of numbers and scores
are table lookups. A token whose score for "outside" leads by more than any
transition can gain is outside on the best path whatever its neighbours are;
Viterbi runs on the stretches between such tokens. This is exact.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field as member

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.sampling import drawn_by_group

OUTSIDE, BEGIN, INSIDE = range(3)
KINDS = ("assign", "access", "hex", "tagged")
MASK = "[SECRET]"
# Training texts of each kind, and the passages that each gives.
KIND_ROWS = 400
PASSAGES, PASSAGE_CHARS = 3, 600
NEIGHBOURS = 63
# Tagged runs shorter than this are no secrets, like the values of fixed assignments.
MIN_CHARS = 6
_CONTEXT = 5
_REMEMBERED = 300_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Finds the texts with a fixed span; valid for Spark's regular expressions too.
_ANY_FIXED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
)
_TOKEN = re.compile(r"\S+")
_QUOTES = "\"'`<>()[]{},;"
_MARKS = _QUOTES + "."
_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Yes-or-no features of a token's shape, in the order of their bits.
_NAMES = re.compile(r"pass|pwd|secret|token|api_?key|credential|auth", re.IGNORECASE)
_LINK = re.compile(r"[^@\s]@[^@\s]+\.\w|^\W*(?:\w+://|www\.|/)|\w/\w+/")
_SHAPES = [
    lambda w: _NAMES.search(w) is not None,
    lambda w: "=" in w or ":" in w,
    lambda w: len(w) >= 8,
    lambda w: len(w) >= 16,
    lambda w: len(w) >= 24,
    lambda w: any(map(str.isdigit, w)),
    lambda w: any(map(str.isdigit, w)) and any(map(str.isalpha, w)),
    lambda w: len(re.findall(r"\d[A-Za-z]|[A-Za-z]\d", w)) >= 3,
    lambda w: w[1:] != w[1:].lower(),
    lambda w: w != w.upper(),
    lambda w: not w.isascii(),
    lambda w: _LINK.search(w) is not None,
]
_SHAPE_COUNT = 1 << len(_SHAPES)
_BITS = (np.arange(_SHAPE_COUNT)[:, None] >> np.arange(len(_SHAPES)) & 1).astype(np.float64)
_EDGE = 0
_CODE_BIT = 1 << 7


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, leftmost and non-overlapping within a kind."""
    found = []
    if "=" in text or ":" in text:
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def shape(token: str) -> int:
    """The shape features of a token as bits of one number."""
    if token.strip(_MARKS).isalpha():  # Most tokens are plain words, which leave half of the features open.
        size, rest = len(token), token[1:]
        return (
            (_NAMES.search(token) is not None) | (size >= 8) << 2 | (size >= 16) << 3 | (size >= 24) << 4
            | (rest != rest.lower()) << 8 | (token != token.upper()) << 9 | (not token.isascii()) << 10
        )
    return sum(1 << i for i, holds in enumerate(_SHAPES) if holds(token))


def _word(token: str) -> str:
    return token.strip(_MARKS + ":=").lower()


class Codes(dict):
    """The number of each token met so far: its shape, and above that its place in a list of words."""

    def __init__(self, words: list[str]):
        self.places = {word: i << len(_SHAPES) for i, word in enumerate(words, 1)}

    def __missing__(self, token: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        code = self[token] = shape(token) | self.places.get(_word(token), 0)
        return code

    def of(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def _file_features(codes: np.ndarray) -> np.ndarray:
    """A constant, and whether over 2 % or 20 % of the tokens look like code."""
    share = np.mean((codes & _CODE_BIT) > 0) if len(codes) else 0
    return np.array([1.0, share > 0.02, share > 0.2])


@dataclass
class Field:
    """Weights (features x labels) for own, previous and next shape, the file and neighbouring words; and transitions.

    `before` and `after` hold a row for "no listed word" and one for each of `words`.
    """

    own: np.ndarray
    previous: np.ndarray
    following: np.ndarray
    file: np.ndarray
    transitions: np.ndarray
    words: list[str] = member(default_factory=list)
    before: np.ndarray = member(default_factory=lambda: np.zeros((1, 3)))
    after: np.ndarray = member(default_factory=lambda: np.zeros((1, 3)))

    def __post_init__(self):
        self.codes = Codes(self.words)
        shapes = [_BITS @ w for w in (self.own, self.previous, self.following)]
        words = np.zeros((len(self.words) + 1, 3)), self.before, self.after
        self.tables = [(w[:, None] + s[None]).reshape(-1, 3) for w, s in zip(words, shapes)]
        t = self.transitions
        gains = t[:, None, :] + t.T[None, :, :] - t[:, OUTSIDE][:, None, None] - t[OUTSIDE][None, :, None]
        self.margin = max(0.0, gains.max())

    def __reduce__(self):
        return Field, (self.own, self.previous, self.following, self.file, self.transitions, self.words, self.before, self.after)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores of each token."""
        before, after = np.roll(codes, 1), np.roll(codes, -1)
        before[0] = after[-1] = _EDGE
        own, previous, following = self.tables
        return own[codes] + previous[before] + following[after] + _file_features(codes) @ self.file

    def viterbi(self, scores: np.ndarray, enclosed: bool = False) -> list[int]:
        """The best labels; with `enclosed`, between two tokens that are outside."""
        best, back = scores[0] + (self.transitions[OUTSIDE] if enclosed else 0), []
        for row in scores[1:]:
            paths = best[:, None] + self.transitions
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        labels = [int((best + (self.transitions[:, OUTSIDE] if enclosed else 0)).argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def tag(self, codes: np.ndarray) -> dict[int, int]:
        """The labels of all tokens that are not outside."""
        if not len(codes):
            return {}
        scores = self.scores(codes)
        open_tokens = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= self.margin)
        found = {}
        for run in np.split(open_tokens, np.flatnonzero(np.diff(open_tokens) > 1) + 1):
            if len(run):
                padded = np.full((len(run) + 2, 3), -1e9)
                padded[1:-1], padded[0, OUTSIDE], padded[-1, OUTSIDE] = scores[run], 0, 0
                low, high = int(run[0] == 0), len(padded) - int(run[-1] == len(codes) - 1)
                labels = self.viterbi(padded[low:high])[1 - low :]
                found |= {int(i): label for i, label in zip(run, labels) if label != OUTSIDE}
        return found


@dataclass
class Stretch:
    """Tokens around a place in a text, with a neighbour on both sides, and the labels of those between."""

    tokens: list[str]
    labels: list[int]
    file: np.ndarray


def _neighbour_words(stretches: list[Stretch]) -> list[str]:
    """The words that stand beside secrets much more often than elsewhere."""
    beside, elsewhere = Counter(), Counter()
    for stretch in stretches:
        labels = [OUTSIDE, *stretch.labels, OUTSIDE]
        for i, token in enumerate(stretch.tokens):
            near = BEGIN in labels[i + 1 : i + 2] or (labels[i - 1 : i] not in ([], [OUTSIDE]))
            (beside if near and labels[i] == OUTSIDE else elsewhere)[_word(token)] += 1
    ranked = sorted((n - elsewhere[word], word) for word, n in beside.items() if word.isalpha() and n > elsewhere[word] and n > 12)
    return [word for _, word in ranked[-NEIGHBOURS:]]


def train(stretches: list[Stretch], steps: int = 120) -> Field:
    """Maximise the likelihood of labelled stretches."""
    words = _neighbour_words(stretches)
    codes, k = Codes(words), len(_SHAPES)
    size, width = max(len(s.labels) for s in stretches), 3 * k + 3
    x, y, mask = np.zeros((len(stretches), size, width)), np.zeros((len(stretches), size), int), np.zeros((len(stretches), size))
    before, after = np.zeros((2, len(stretches), size), int)
    for i, s in enumerate(stretches):
        n, found = len(s.labels), codes.of(s.tokens)
        bits = _BITS[found & (_SHAPE_COUNT - 1)]
        x[i, :n] = np.hstack([bits[1:-1], bits[:-2], bits[2:], np.tile(s.file, (n, 1))])
        before[i, :n], after[i, :n] = found[:-2] >> k, found[2:] >> k
        y[i, :n], mask[i, :n] = s.labels, 1
    weights, moves, left, right = params = [np.zeros(shape) for shape in ((width, 3), (3, 3), (len(words) + 1, 3), (len(words) + 1, 3))]
    gold, pairs = np.eye(3)[y] * mask[..., None], np.zeros((3, 3))
    np.add.at(pairs, (y[:, :-1], y[:, 1:]), mask[:, 1:])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in params]
    for step in range(1, steps + 1):
        expected, expected_pairs = _marginals(x @ weights + left[before] + right[after], moves, mask)
        error = gold - expected
        grads = [x.reshape(-1, width).T @ error.reshape(-1, 3), pairs - expected_pairs]
        for places in (before, after):
            grads.append(np.stack([np.bincount(places.ravel(), error[..., label].ravel(), len(words) + 1) for label in range(3)], axis=1))
            grads[-1][0] = 0
        for w, m, g in zip(params, moments, grads):
            g = g - 0.1 * w
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            w += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return Field(weights[:k], weights[k : 2 * k], weights[2 * k : 3 * k], weights[3 * k :], moves, words, left, right)


def _marginals(scores: np.ndarray, moves: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected labels of each token and expected transitions, by forward and backward sums."""
    count, size, _ = scores.shape
    potentials, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    ahead, behind = np.empty_like(scores), np.ones_like(scores)
    ahead[:, 0] = potentials[:, 0]
    for t in range(1, size):
        ahead[:, t] = ahead[:, t - 1] @ step * potentials[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(size - 2, -1, -1):
        following = (behind[:, t + 1] * potentials[:, t + 1]) @ step.T
        behind[:, t] = np.where(mask[:, t + 1, None] > 0, following / following.sum(axis=1, keepdims=True), 1)
    expected = ahead * behind
    expected = expected / expected.sum(axis=2, keepdims=True) * mask[..., None]
    joint = ahead[:, :-1, :, None] * step * (potentials * behind)[:, 1:, None, :]
    joint = joint / joint.sum(axis=(2, 3), keepdims=True) * mask[:, 1:, None, None]
    return expected, joint.sum(axis=(0, 1))


def _credential(rng: random.Random) -> str:
    """A made-up credential: a key of letters and digits, perhaps with a prefix, or a password with signs."""
    letters = rng.choice((string.ascii_letters, string.ascii_uppercase, string.ascii_lowercase)) + string.digits * 2
    if rng.random() < 0.3:
        return "".join(rng.choices(string.ascii_letters + string.digits * 3 + "!#$%&*+-?@^_", k=rng.randint(10, 20))) + str(rng.randrange(10))
    prefix = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4))) + rng.choice("_-") if rng.random() < 0.4 else ""
    return prefix + "".join(rng.choices(letters + rng.choice(("", "-_", "+/")), k=rng.randint(14, 44)))


def _dressed(rng: random.Random) -> tuple[list[str], list[int]]:
    """Tokens with a made-up credential, as it may stand in prose, settings or headers, and their labels."""
    quote, end, made = rng.choice(("", "", '"', "'", "`")), rng.choice(("", "", ".", ",", ";")), _credential(rng)
    value, name = f"{quote}{made}{quote}{end}", rng.choice(("password", "secret", "token", "key", "credentials", "pwd", "passphrase", "login", "auth"))
    return rng.choice((
        ([value], [BEGIN]), ([value], [BEGIN]), ([name, "is", value], [OUTSIDE, OUTSIDE, BEGIN]), ([name, value], [OUTSIDE, BEGIN]),
        ([f"{name}:", value], [OUTSIDE, BEGIN]), (["Bearer", value], [OUTSIDE, BEGIN]), ([f"{name.upper()}_{rng.randrange(9)}={value}"], [BEGIN]),
    ))


def _harmless(rng: random.Random) -> str:
    """A made-up token with digits or signs that is no secret."""
    word, other = ("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))) for _ in range(2))
    number = str(rng.randrange(10 ** rng.randint(1, 16)))
    return rng.choice((
        number, f"{word}{number[:3]}@{other}.org", f"https://{word}.org/{other}/{number}", f"www.{word}.org", f"{word}_{number[:4]}.txt", f"v{number[:1]}.{number[-1]}.2",
        f"2024-05-{number[:1]}1T10:00:00Z", f"({word[:3].upper()}-{number[:4]})", f"{word}-{other}-{word}", f"{word}/{other}", f"{word.upper()}{number[:2]}",
        f"{number[:2]}:{number[:2]}", f"{number[:4]}x{number[:4]}", f"+{number}", "###", "=====", f"{word}={other}", f"{word}{other}{word}", f"§{number[:3]}", f"{number[:2]}th",
    ))


def _examples(texts: Iterable[str]) -> Iterator[Stretch]:
    """Stretches around covered tokens, as they are and in other dress, and plain ones with harmless tokens."""
    rng = random.Random(0)
    for text in texts:
        found = list(_TOKEN.finditer(text))
        if not found:
            continue
        starts, ends = np.array([t.start() for t in found]), np.array([t.end() for t in found])
        tokens, labels = [t[0] for t in found], np.zeros(len(found), int)
        for _, start, end in sorted(fixed_spans(text), key=lambda s: s[1]):
            covered = np.flatnonzero((starts < end) & (ends > start) & (labels == OUTSIDE))
            labels[covered] = INSIDE
            labels[covered[:1]] = BEGIN
        file = _file_features(np.array([shape(t) for t in tokens]))

        def stretch(low: int, high: int, put: list[str], marks: list[int]) -> Stretch:
            """The surroundings of tokens low to high, with others in their place."""
            first, last = max(0, low - _CONTEXT), min(len(tokens), high + _CONTEXT)
            line = [*tokens[max(0, first - 1) : low], *put, *tokens[high : last + 1]]
            line = [""] * int(first == 0) + line + [""] * int(last == len(tokens))
            return Stretch(line, [*labels[first:low], *marks, *labels[high:last]], file)

        for at in np.flatnonzero(labels == BEGIN):
            end = at + 1
            while end < len(labels) and labels[end] == INSIDE:
                end += 1
            yield stretch(at, end, tokens[at:end], list(labels[at:end]))
            for _ in range(3):
                yield stretch(at, end, *_dressed(rng))
        at = rng.randrange(len(tokens))
        if labels[at] == OUTSIDE:
            yield stretch(at, at + 1, tokens[at : at + 1], [OUTSIDE])
            yield stretch(at, at + 1, [_harmless(rng)], [OUTSIDE])


def training_passages(text: str) -> list[str]:
    """Up to `PASSAGES` passages from all of a text, around its fixed spans if it has any."""
    places = sorted({(start + end) // 2 for _, start, end in fixed_spans(text)}) or range(PASSAGE_CHARS // 2, len(text) + PASSAGE_CHARS // 2, PASSAGE_CHARS)
    chosen = sorted({places[i * len(places) // PASSAGES] for i in range(PASSAGES)}) if places else []
    return [text[max(0, at - PASSAGE_CHARS // 2) : at + PASSAGE_CHARS // 2] for at in chosen]


def _passages_column(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(training_passages)

    return cut(text)


def fit(docs: DataFrame, text_col: str = "text", kind_rows: int = KIND_ROWS) -> Field:
    """Train on passages of at most `kind_rows` texts of each kind, drawn by a hash of the text.

    The kinds are texts that match a fixed pattern anywhere, however rare these
    are; others with a digit beside a letter, which look most like them; and the
    rest. Each text gives up to `PASSAGES` passages of `PASSAGE_CHARS` characters from
    all of its length, those of the first kind around their matches.
    """
    text = F.col("text")
    kind = F.when(text.rlike(_ANY_FIXED), "secret").when(text.rlike("[A-Za-z][0-9]"), "mixed").otherwise("plain")
    texts = docs.select(F.col(text_col).alias("text")).filter("text IS NOT NULL").withColumn("kind", kind)
    sample = drawn_by_group(texts, "kind", text, kind_rows).select("_draw", _passages_column(text).alias("passages"))
    rows = sorted(sample.collect(), key=lambda r: r["_draw"])
    examples = list(_examples(passage for row in rows for passage in row.passages))
    return train(examples or [Stretch(["", "", ""], [OUTSIDE], np.array([1.0, 0, 0]))])


def _uncovered(text: str, start: int, end: int, fixed: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The pieces of a span between sorted fixed ones, without white space and lone quotes at their ends."""
    for low, high in [*(f for f in fixed if f[0] < end and f[1] > start), (end, end)]:
        piece = text[start:low]
        head, rest = piece[: len(piece) - len(piece.lstrip(_MARKS + _SPACES))], piece.rstrip(_MARKS + _SPACES)
        if any(map(str.isalnum, rest)):
            tail = piece[len(rest) :]
            yield start + len(head.rstrip(_MARKS)), low - len(tail.lstrip(_MARKS))
        start = max(start, high)


def spans(text: str, field: Field) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and kind: fixed ones and those the field adds.

    An added span is `tagged` and holds a letter or digit; it joins a begin with the insides that follow,
    without quotes around it. Where fixed spans cover a part of it, the pieces
    between them are the added spans.
    """
    found = fixed_spans(text)
    fixed = sorted((start, end) for _, start, end in found)
    labels = field.tag(field.codes.of(text.split()))
    if labels:
        tokens, runs = [m.span() for m in _TOKEN.finditer(text)], []
        for at, label in sorted(labels.items()):
            if label == INSIDE and runs and runs[-1][1] == at - 1:
                runs[-1][1] = at
            else:
                runs.append([at, at])
        for first, last in runs:
            piece = text[tokens[first][0] : tokens[last][1]]
            start = tokens[first][0] + len(piece) - len(piece.lstrip(_QUOTES))
            end = start + len(piece.strip(_MARKS))
            if end - start >= MIN_CHARS:
                found += [("tagged", *piece) for piece in _uncovered(text, start, end, fixed)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def spans_column(text: Column, field: Field) -> Column:
    """The secrets of a text column as array<struct<kind, start, end>>; none for null or empty texts.

    Positions are code points, the end exclusive.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in spans(t or "", field)] for t in texts], dtype=object)

    return find(text)


def redacted(text: str, found: list[tuple[str, int, int]], mask: str = MASK) -> str:
    """A text with `mask` in place of each secret; overlapping and touching ones share a mask."""
    parts, at = [], 0
    for _, start, end in found:
        if start > at or not parts:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted_column(text: Column, field: Field) -> Column:
    """A text column without its secrets; null stays null."""

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else redacted(t, spans(t, field)) for t in texts], dtype=object)

    return redact(text)
