"""Document lengths in flat token files against a plain scan, for many block sizes."""

from __future__ import annotations

import numpy as np
import pytest

from pagewatch.llm.token_counts import document_lengths


def plain(tokens, end):
    rows, start = [], 0
    for i, t in enumerate(tokens):
        if t == end:
            rows.append((len(rows), start, i - start))
            start = i + 1
    return rows + ([(len(rows), start, len(tokens) - start)] if start < len(tokens) else [])


@pytest.mark.parametrize("block", [1, 7, 64, 10_000])
def test_blocks_are_stitched(spark, tmp_path, block):
    rng = np.random.default_rng(block)
    files = {
        "a.bin": rng.integers(0, 12, 90), "b.bin": np.full(5, 9), "c.bin": np.array([], int), "d.bin": np.array([9]),
        "e.bin": np.append(np.full(70, 3), 9), "f.bin": np.full(65, 3), "other.txt": np.full(3, 9),
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(tokens.astype("<u2").tobytes())
    got = document_lengths(spark, str(tmp_path), 9, block_tokens=block).collect()
    expected = {(n, *r) for n, tokens in files.items() if n.endswith("bin") for r in plain(tokens.tolist(), 9)}
    assert {(r.path.rpartition("/")[2], r.document, r.start, r.n_tokens) for r in got} == expected and len(got) == len(expected)


def test_cut_file_is_an_error(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole tokens"):
        document_lengths(spark, str(tmp_path), 9).collect()
