"""Quality rules: text statistics and a learned decision list, all in Spark expressions.

The list is learned by sequential covering. A rule is a conjunction of
thresholds on the statistics; it grows by the condition that gains most
information about bad texts, is pruned back on texts kept aside, and is
accepted if nearly all it covers there is bad. What it covers is then removed
and the next rule is learned from the rest. The result is an ordered list that
reads as text and runs as one conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.sampling import drawn

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 6_000
MIN_PRECISION = 0.95
MIN_COVERED = 5
_MAX_CONDITIONS = 4
_THRESHOLDS = 40
_SPACES = " \t\n\x0b\x0c\r"

#: Ratios the rules may use, as SQL over the counted statistics.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_words_per_word": "n_capital_words / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and two more counts.

    Words are separated by ASCII white space. Repeated words are those in a
    run of three words that occurs more than once in the text. Three-word runs
    are compared by a 64-bit hash, sorted with their positions, so the cost of
    a text grows with its length and not with its square. Null is empty.
    """
    text, n = F.coalesce(F.col(text_col), F.lit("")), F.col("n_words").cast("int")
    trimmed = F.btrim(text, F.lit(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    counted = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")),
        "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long"),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]+")).cast("long"),
    })
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).drop("_words", "_lines")
    pairs = F.zip_with("_hashes", F.slice("_hashes", 2, n), lambda a, b: F.xxhash64(a, b))
    runs = F.slice(F.zip_with(pairs, F.slice("_hashes", 3, n), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(n - 2, F.lit(0)))
    counted = counted.withColumn("_runs", runs).drop("_hashes")
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("_placed", F.when(repeats, placed)).drop("_runs")
    equal = F.zip_with("_placed", F.slice("_placed", 2, n), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    counted = counted.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))).drop("_placed")
    steps = F.zip_with("_starts", F.slice("_starts", 2, n), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """`feature` is at least (`above`) or below the threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] >= self.threshold) == self.above

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Rows = list[tuple[dict[str, float], bool]]


def _covered(rule: Rule, rows: Rows) -> Rows:
    return [r for r in rows if all(c.holds(r[0]) for c in rule)]


def _bad(rows: Rows) -> int:
    return sum(bad for _, bad in rows)


def _grow(rows: Rows) -> Rule:
    """Add the condition with the largest information gain until only bad texts are covered."""
    rule: Rule = ()
    while len(rule) < _MAX_CONDITIONS and 0 < _bad(rows) < len(rows):
        before, best = math.log2(_bad(rows) / len(rows)), (1e-9, None)
        for feature in FEATURES:
            ordered = sorted((r[0][feature], r[1]) for r in rows)
            total, below = _bad(rows), 0
            every = max(1, len(ordered) // _THRESHOLDS)
            for at, (value, bad) in enumerate(ordered):
                if at and value > ordered[at - 1][0] and (at % every == 0 or bad != ordered[at - 1][1]):
                    middle = (value + ordered[at - 1][0]) / 2
                    for above, p, size in ((False, below, at), (True, total - below, len(ordered) - at)):
                        gain = p * (math.log2(p / size) - before) if p else 0
                        if gain > best[0]:
                            best = (gain, Condition(feature, above, middle))
                below += bad
        if best[1] is None:
            break
        rule += (best[1],)
        rows = _covered(rule, rows)
    return rule


def _prune(rule: Rule, rows: Rows) -> Rule:
    """The shortest beginning of a rule with the best balance of bad over good texts."""

    def worth(size: int) -> float:
        covered = _covered(rule[:size], rows)
        return (2 * _bad(covered) - len(covered)) / max(1, len(covered))

    return rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))] if rule else rule


def learn(rows: Rows, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """An ordered list of rules that cover bad texts. Every third row is kept aside for pruning."""
    growing = [r for i, r in enumerate(rows) if i % 3]
    aside = rows[::3]
    rules: list[Rule] = []
    while _bad(growing):
        rule = _prune(_grow(growing), aside)
        covered = _covered(rule, aside)
        if not rule or _bad(covered) < max(MIN_COVERED, min_precision * len(covered)):
            break
        rules.append(rule)
        growing = [r for r in growing if not all(c.holds(r[0]) for c in rule)]
        aside = [r for r in aside if not all(c.holds(r[0]) for c in rule)]
    return rules


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from about `sample_rows` labelled documents at most, drawn by a hash of their id.

    `labels` has doc_id and quality (0 is bad); null labels are not used.
    Documents that fail the fixed rules teach nothing.
    """
    usable = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn(usable, F.col("doc_id"), sample_rows)), "doc_id")
    # The fixed rules are applied after collecting: as a filter they would move below the join, to all documents.
    rows = with_statistics(texts).select(
        "_draw", base_failed().alias("failed"), (F.col("quality") == 0).alias("bad"), *[F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()]
    )
    found = sorted((r for r in rows.collect() if not r.failed), key=lambda r: r["_draw"])
    return learn([({k: r[k] for k in FEATURES}, r.bad) for r in found])


def rule_column(rules: list[Rule]) -> Column:
    """The text of the first rule that covers a row of statistics, else null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        covers = reduce(lambda a, b: a & b, (c.expression() for c in rule))
        found = F.when(covers, " and ".join(map(str, rule))).otherwise(found)
    return found


def judged(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """`docs` with the statistics, `base_failed`, the `rule` that rejects a text, and `kept`."""
    found = with_statistics(docs, text_col).withColumns({"base_failed": base_failed(), "rule": rule_column(rules)})
    return found.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
