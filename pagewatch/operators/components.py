"""Connected components by star contraction.

Each round links every node's larger neighbours to its smallest neighbour,
then every node's smaller neighbours to the smallest of them. The graph
shrinks to one star per component, whose centre is the smallest node, in a
number of rounds that grows with the logarithm of the longest chain. The loop
ends only when a round changes nothing.

The smallest neighbour is an aggregation with partial combine, so a hub is
reduced inside the map tasks; the join that follows has one row per node on
one side, so adaptive execution can split a hub's rows. Every round's links
are written to the shared folder, which cuts the lineage and survives the
loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.session import stored


def _smallest_linked(links: DataFrame) -> DataFrame:
    """(node, other) with the smallest `other` of each node as `low`."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lows, "node")


def _contract(links: DataFrame) -> DataFrame:
    """One round over links whose `node` is larger than `other`."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (
        _smallest_linked(both)
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
        .distinct()
    )
    small = _smallest_linked(large)
    return (
        small.select(F.col("other").alias("node"), F.col("low").alias("other"))
        .filter(F.col("node") > F.col("other"))
        .union(small.select("node", F.col("low").alias("other")))
        .distinct()
    )


def _digest(links: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "other")
    row = links.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first()
    return tuple(row)


def component_of(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of `edges` that is linked to another.

    `component` is the smallest node reachable. Nulls and self-links are
    ignored; nodes without another link are left out.
    """
    a, b = F.col(left), F.col(right)
    links = stored(
        edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links"
    )
    seen = _digest(links)
    while seen[0]:
        links = stored(_contract(links), "links")
        now = _digest(links)
        if now == seen:
            break
        seen = now
    centres = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(centres)


def link_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Per node: `component`, the smallest node of its component, and `size`.

    `edges` holds (node, link) pairs; nodes sharing a link are connected. The
    nodes of one link are tied to its smallest node, not to each other.
    """
    pairs = stored(edges.select(node, link).distinct(), "pairs")
    lows = pairs.groupBy(link).agg(F.min(node).alias("_low"))
    components = component_of(pairs.join(lows, link), node, "_low").withColumnRenamed("node", node)
    labels = (
        pairs.select(node).distinct().join(components, node, "left")
        .select(node, F.coalesce("component", node).alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")
