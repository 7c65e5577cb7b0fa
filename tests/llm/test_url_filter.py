"""Url rules and trust over links, against plain-Python versions on made-up pages."""

from __future__ import annotations

import pytest

from pagewatch.llm import url_filter as uf

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x", "http://a.example.com/en/", "http://a.example.com/EN/",
    "http://example.com", "https://xexample.com/en/1", "http://b.net/es/2#t", "http://b.net/es", "http://b.net/en/1", "x://y://z/p",
    "http://c.org?/q://d.com/", "http://É.com/ü", "http://www.example.com:80/en/", "http://a.org\n/b\nc?d", "net://net/fr/",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(r), r, v) for v, r in uf.RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_hosts_paths_and_rules(spark):
    df = spark.createDataFrame([(i, u, None, "r") for i, u in enumerate(URLS)], "page_id long, url string, html string, rule string")
    got = {r.page_id: r for r in uf.judged_urls(df).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert verdict in (None, got[i].verdict)
    assert uf.judged_urls(df.limit(0)).count() == 0


def test_spread_matches_plain_iteration(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "f")]
    seeds = [("a", 1.0, 0.0), ("d", 1.0, 0.0), ("f", 0.0, 1.0), ("c", 0.0, 1.0)]
    got = {r.host: (r.trust, r.distrust) for r in uf.spread(
        spark.createDataFrame(seeds, "host string, trust double, distrust double"), spark.createDataFrame(links, "source string, target string")
    ).collect()}
    for kind, edges in ((0, links), (1, [(b, a) for a, b in links])):
        start = {h: s[kind] / 2 for h, *s in seeds}
        rank = dict.fromkeys("abcdef", 0.0)
        for _ in range(100):
            rank = {
                h: 0.3 * start.get(h, 0) + 0.7 * sum(rank[a] / sum(x == a for x, _ in edges) for a, b in edges if b == h) for h in rank
            }
        assert {h: got.get(h, (0, 0))[kind] for h in rank} == pytest.approx(rank, abs=2e-3)


def test_links_decide_hosts_without_rules(spark):
    rules = (("allow", "good.org/"), ("block", "bad.org/"))
    pages = [
        (1, "http://good.org/", '<a href="https://Friend.info/x">f</a><a href=/local>'), (2, "http://bad.org/", ""),
        (3, "http://friend.info/", None), (4, "http://shill.info/", "<A class=x HREF='//bad.org/buy'>b</A>"), (5, "http://lone.info/", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in uf.judged_urls(df, rules).collect()} == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow"}
