"""Shared lines against a plain version, also when one line fills several tasks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pagewatch.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def plain(rows: list[tuple], min_docs: int, keep_first: bool) -> list[tuple]:
    found = defaultdict(list)
    for doc, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            if key(line):
                found[key(line)].append((doc, text or "", i))
    first = {k: min(v, key=lambda x: (x[0], x[2])) for k, v in found.items()}
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for i, line in enumerate(lines)
            if not key(line) or len({v[:2] for v in found[key(line)]}) < min_docs
            or (keep_first and first[key(line)] == (doc, text or "", i))
        ]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("batch", [7, 10_000])
def test_kept_lines_match_a_plain_version(spark, keep_first, batch):
    rng = random.Random(3)
    lines = ["Common", " common\t", "COMMON", "", "  ", "É", "é", "rare \x85", *[f"line {i}" for i in range(60)]]
    weights = [60, 40, 20, 5, 5, 3, 3, 1, *[1] * 60]
    rows = [(i, "\n".join(rng.choices(lines, weights, k=rng.choice([1, 3, 12])))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "Common\n" * 500), (1, "common\nother"), rows[5]]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, keep string, position int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = line_dedup.without_repeated_lines(docs, min_docs=5, keep_first=keep_first)
        assert got.columns == ["doc_id", "text", "keep", "position", "n_lines", "n_dropped"]
        if keep_first:  # Two texts share the id 1: which comes first is open.
            rows, got = [r for r in rows if r[0] != 1], got.filter("doc_id != 1")
            docs = docs.filter("doc_id != 1")
            got = line_dedup.without_repeated_lines(docs, min_docs=5, keep_first=True)
        assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == plain(rows, 5, keep_first)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_missing_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a\nb"), (None, "a\nc"), (None, None), (4, "A")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, schema), min_docs=3).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got) == [(0, "", 0), (0, "b", 1), (0, "c", 1), (4, "", 1)]
