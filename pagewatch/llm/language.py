"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters of several
widths slide over a window, the strongest response of each is kept, and a
softmax layer turns these into language probabilities. A text's probabilities
are the means over all its windows.

A filter of width w is a sum of w table lookups by byte. The rarer bytes share
one symbol, so that at prediction the tables of neighbouring bytes can be
merged into one small table per pair, which halves the lookups. Training runs in numpy on a bounded sample of labelled
texts; prediction runs in batches inside Spark's tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.sampling import drawn_by_group, passages

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SYMBOLS = 64
LANGUAGE_ROWS = 750
TEXT_WINDOWS = 4
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]")
_BATCH = 512


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as ½ or Ⅷ stand in words but are numbers."""
    return any(found[0].isalpha() for found in _WORD.finditer(text))


def _windows(text: str) -> np.ndarray:
    """A text's bytes in rows of a window each, the last one padded with spaces."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    rows = -(-len(data) // WINDOW)
    padded = np.full(rows * WINDOW, 32, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(rows, WINDOW)


def _symbols(windows: np.ndarray) -> np.ndarray:
    """A symbol for each byte: its own for the most frequent ones, 0 for the rest."""
    counts = np.bincount(windows.ravel(), minlength=256)
    found = np.zeros(256, np.uint8)
    found[np.argsort(-counts, kind="stable")[: SYMBOLS - 1]] = np.arange(1, SYMBOLS)
    return found


@dataclass
class Network:
    """Byte symbols, filter tables per width (width x symbols x filters) and the softmax layer."""

    languages: list[str]
    symbols: np.ndarray
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """Per width: tables over symbol pairs, and over a single symbol where one is left."""
        found = []
        for f in self.filters:
            pairs = [(f[k][:, None] + f[k + 1][None]).reshape(SYMBOLS**2, -1) for k in range(0, len(f) - 1, 2)]
            found.append(pairs + [f[-1]] * (len(f) % 2))
        return found

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Probabilities (windows x languages)."""
        found = []
        for at in range(0, len(windows), _BATCH):
            part = np.ascontiguousarray(self.symbols[windows[at : at + _BATCH]].T).astype(np.int64)
            pairs = part[:-1] * SYMBOLS + part[1:]
            pooled = []
            for f, own in zip(self.filters, tables):
                span = WINDOW - len(f) + 1
                response = own[0].take(pairs[:span], axis=0)
                for k, table in enumerate(own[1:], 1):
                    keys = pairs if len(table) > SYMBOLS else part
                    response += table.take(keys[2 * k : 2 * k + span], axis=0)
                pooled.append(response.max(axis=0))
            found.append(self._softmax(np.concatenate(pooled, axis=1)))
        return np.concatenate(found) if found else np.empty((0, len(self.languages)), np.float32)


def train(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 3) -> Network:
    """Fit a network by stochastic gradient descent with momentum-scaled steps (Adam).

    Without a text that has a letter, the network knows no language.
    """
    languages = sorted({label for text, label in zip(texts, labels) if has_letter(text)})
    rng = np.random.default_rng(seed)
    inputs, targets = [], []
    for text, label in zip(texts, labels):
        if has_letter(text):
            rows = _windows(text)
            inputs.append(rows)
            targets += [languages.index(label)] * len(rows)
    x, y = np.concatenate(inputs or [np.empty((0, WINDOW), np.uint8)]), np.array(targets, int)
    symbols = _symbols(x)
    x = symbols[x]
    net = Network(
        languages,
        symbols,
        [rng.normal(0, 0.1, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.filters, net.dense, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs if languages else 0):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            for w, (m, v), g in zip(weights, moments, _gradients(net, x[rows], y[rows])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients; only the strongest position of a filter learns."""
    pooled, places = [], []
    for f in net.filters:
        span = WINDOW - len(f) + 1
        response = sum(f[k].take(x[:, k : k + span], axis=0) for k in range(len(f)))
        best = response.argmax(axis=1)
        places.append(best)
        pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0])
    hidden = np.concatenate(pooled, axis=1)
    error = net._softmax(hidden)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.dense.T) * (hidden > 0)
    found, rows = [], np.arange(len(x))[:, None]
    for i, (f, best) in enumerate(zip(net.filters, places)):
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        grad = np.zeros_like(f)
        for k in range(len(f)):
            np.add.at(grad[k], (x[rows, best + k], np.arange(FILTERS)[None]), own)
        found.append(grad)
    return [*found, np.maximum(hidden, 0).T @ error, error.sum(axis=0)]


def fit(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", language_rows: int = LANGUAGE_ROWS, text_windows: int = TEXT_WINDOWS
) -> Network:
    """Train on about `language_rows` distinct texts of each language at most, drawn by a hash of the text.

    Each gives up to `text_windows` windows from all of its length. Null texts
    and labels are not used.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).filter("text IS NOT NULL AND label IS NOT NULL")
    sample = drawn_by_group(usable, "label", F.col("text"), language_rows).select("_draw", "label", passages(F.col("text"), text_windows, WINDOW).alias("passages"))
    rows = sorted(sample.collect(), key=lambda r: (r["_draw"], r.label))
    windows = [(p.encode("utf-8", "replace")[:WINDOW].decode("utf-8", "ignore"), r.label) for r in rows for p in r.passages]
    return train([text for text, _ in windows], [label for _, label in windows])


def identify(texts: Iterable[str | None], net: Network, tables: list[list[np.ndarray]]) -> list[tuple[str, float]]:
    """(language, score) of each text, from the mean over all its windows."""
    windows = [_windows(t) if t is not None and has_letter(t) else None for t in texts]
    known = [w for w in windows if w is not None]
    if not known or not net.languages:
        return [(UNDETERMINED, 0.0)] * len(windows)
    counts = np.array([len(w) for w in known])
    sums = np.add.reduceat(net.predict(np.concatenate(known), tables), np.cumsum(counts) - counts, dtype=np.float64)
    means = sums / counts[:, None]
    found = iter(zip(means.argmax(axis=1), means.max(axis=1)))
    named = ((net.languages[best], min(1.0, float(score))) for best, score in found)
    return [(UNDETERMINED, 0.0) if w is None else next(named) for w in windows]


def language_column(text: Column, net: Network) -> Column:
    """A struct (lang_pred, score) for a text column.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if the network knows no language. All of a text counts, however long.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = net.tables()
        for texts in batches:
            yield pd.DataFrame(identify(texts, net, tables), columns=["lang_pred", "score"])

    return predict(text)
