"""Filter urls by rules, and hosts no rule decides by trust that flows over links.

Trust starts at hosts most of whose pages the rules allow and flows along
links. Distrust starts at hosts most of whose pages the rules block and flows
against the links, to those that point there. Both are personalised PageRank.
A host is linked to every host its pages link to, and to its parent domain and
back. A host is blocked when its distrust exceeds its trust.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.session import stored

DAMPING = 0.7
TOLERANCE = 1e-3
_ROUNDS_PER_WRITE = 5
_LINKED = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^"'\s>/?#]+)"""

#: (verdict, rule): a host with all its subdomains, and the start of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?`, `#` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_column(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + name)) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(source, target) of distinct hosts: links in pages (host, html), and parent domains both ways."""
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(_LINKED), 1))).alias("target"),
    ).withColumn("target", F.translate("target", ascii_uppercase, ascii_lowercase))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = pages.select(F.col("host").alias("source"), parent.alias("target"))
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return reduce(DataFrame.union, (linked, up, down)).filter("source != target AND source != '' AND target != ''").distinct()


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from `seeds` (host, trust, distrust).

    The seeds of a kind share a mass of one. Rounds go on until what a round
    can still add anywhere is below `tolerance` of it.
    """
    total = seeds.agg(F.sum("trust").alias("all_trust"), F.sum("distrust").alias("all_distrust"))
    start = stored(seeds.crossJoin(F.broadcast(total)).select(
        "host", (F.col("trust") / F.greatest("all_trust", F.lit(1e-300))).alias("trust"),
        (F.col("distrust") / F.greatest("all_distrust", F.lit(1e-300))).alias("distrust"),
    ), "seeds")
    out, into = (links.groupBy(end).agg(F.count("*").alias(n)) for end, n in (("source", "n_out"), ("target", "n_in")))
    weighted = stored(links.join(out, "source").join(into, "target"), "host-links")
    ranks = start.select("host", *[(F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust")])
    moved, left, rounds = ranks, damping, 0
    while left > tolerance:
        forward = weighted.join(moved, weighted.source == moved.host).select(
            F.col("target").alias("host"), (F.col("trust") * damping / F.col("n_out")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        backward = weighted.join(moved, weighted.target == moved.host).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (F.col("distrust") * damping / F.col("n_in")).alias("distrust")
        )
        moved = forward.union(backward).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        rounds += 1
        left *= damping
        moved = stored(moved, "moved")
        ranks = ranks.union(moved)
        if rounds % _ROUNDS_PER_WRITE == 0:
            ranks = stored(_summed(ranks), "ranks")
    return _summed(ranks)


def _summed(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judged_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Per page: id, host, path, the `rule` that fits (else null) and `verdict`, allow or block.

    Where no rule fits, the host's trust and distrust decide; a host that
    neither reaches, and a url without a host, are allowed. Null pages have no
    links. Repeated rows are each returned; other columns are ignored.
    """
    url = F.col(url_col)
    own = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), F.col(html_col).alias("html"))
    links = stored(host_links(own), "links")
    ruled = own.drop("html").withColumn("found", rule_column(F.col("host"), F.col("path"), rules))
    share = ruled.groupBy("host").agg(*[
        F.avg((F.coalesce("found.verdict", F.lit("")) == verdict).cast("double")).alias(verdict) for verdict in ("allow", "block")
    ])
    seeds = share.filter("host != ''").select(
        "host", (F.col("allow") > 0.5).cast("double").alias("trust"), (F.col("block") > 0.5).cast("double").alias("distrust")
    ).filter("trust + distrust > 0")
    blocked = spread(seeds, links).filter("distrust > trust").select("host", F.lit("block").alias("by_host"))
    return ruled.join(blocked, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"),
    )
