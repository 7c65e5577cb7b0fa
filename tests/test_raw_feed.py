"""The raw feed gives the same messages whatever its line ends and wherever it is cut."""

from __future__ import annotations

import random

import pytest

from pagewatch.sources import raw_feed


def plain_messages(text: str) -> list[str]:
    lines, found, kind, data = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1], [], "message", []
    for line in lines:
        name, _, value = line.partition(":")
        value = value.removeprefix(" ")
        if not line:
            if kind == "message" and "\n".join(data):
                found.append("\n".join(data))
            kind, data = "message", []
        elif name == "event":
            kind = value
        elif name == "data":
            data.append(value)
    return found


# Made-up feeds, among them one without an end and one that opens with blank lines.
FEEDS = {
    1: "event: message\nid: 1\ndata: {\"title\": \"Überblick 漢字 🎉\"}\n\n:ok\n\nevent: error\ndata: x\n\ndata: a\ndata:  b\ndata\n\n\n\ndata: again\n\ndata: again\n\ndata: cut",
    2: "\n\n\ndata: first\n\nretry: 10\n\ndata:\n\nevent: ping\nevent: message\ndata: last\n\n", 3: "data: never ended\n", 4: "",
    5: "".join(f"data: message {i}\n\n" + ":\n\n" * (i % 3) for i in range(300)),
}


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("longest", [1, 7, 10_000])
def test_messages_do_not_depend_on_cuts_or_line_ends(spark, monkeypatch, end, longest):
    monkeypatch.setattr(raw_feed, "SLICE_PIECES", 50)
    monkeypatch.setattr(raw_feed, "SLICE_FRAMES", 20)
    rng, rows = random.Random(longest), []
    for connection, text in FEEDS.items():
        data, at, piece = text.replace("\n", end).encode(), 0, 0
        while at < len(data):
            size = rng.randint(0, longest)
            rows.append((connection, piece, bytearray(data[at : at + size])))
            at, piece = at + size, piece + 1
    rng.shuffle(rows)
    got = raw_feed.feed_messages(spark.createDataFrame(rows, "connection_id long, piece long, value binary")).collect()
    want = {(connection, i, value) for connection, text in FEEDS.items() for i, value in enumerate(plain_messages(text), 1)}
    assert len(got) == len(want) > 300 and set(map(tuple, got)) == want


def test_files_of_any_size_are_read_in_pieces(spark, tmp_path):
    for connection, text in FEEDS.items():
        (tmp_path / f"{connection}.txt").write_bytes(text.replace("\n", "\r\n").encode())
    for size in (100, 10**6):
        got = raw_feed.feed_messages(raw_feed.read_pieces(spark, str(tmp_path), size), "path").collect()
        assert {(int(r.path.rpartition("/")[2][:-4]), r.message_no, r.value) for r in got} == {
            (connection, i, value) for connection, text in FEEDS.items() for i, value in enumerate(plain_messages(text), 1)
        }
