"""Connected components of a graph of any size or shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _downward(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("hi") > F.col("lo")).distinct()


def _towards_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour to its larger neighbours."""
    ends = links.select(F.col("lo").alias("node"), F.least("hi", "lo").alias("seen")).unionByName(
        links.select(F.col("hi").alias("node"), F.col("lo").alias("seen"))
    )
    smallest = ends.groupBy("node").agg(F.min("seen").alias("root"))
    return _downward(
        links.join(smallest, links["lo"] == smallest["node"]).select("hi", F.col("root").alias("lo"))
    )


def _gather_smaller(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = links.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return _downward(moved.unionByName(smallest.select("hi", F.col("root").alias("lo"))))


def _signature(links: DataFrame) -> tuple:
    hashed = F.xxhash64("hi", "lo")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, component).

    Alternating star contraction: links are redirected towards the smallest
    neighbour from both sides until each component is a star around its
    smallest node.  The rounds grow with the logarithm of the longest chain,
    there is no limit on them, and no step gathers the neighbours of a node:
    each is a minimum with map-side combining and an equi-join that adaptive
    execution can split at a hub.  Each round is checkpointed, so a lost
    executor does not undo earlier rounds.

    Nodes without a link to another node (and null ends) are not returned:
    they are their own component.
    """
    links = _downward(
        edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    ).checkpoint()
    before = _signature(links)
    while before[0]:
        links = _gather_smaller(_towards_smallest_neighbour(links)).checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
