"""Who is influential: PageRank over the links between authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds that run as one job before their result is checkpointed and checked.
ROUNDS_PER_CHECK = 8


def reply_links(raw: DataFrame) -> DataFrame:
    """Each author (src) with every other author (dst) whose posts they reply to, once."""
    author = F.col("user.screen_name")
    replies = raw.select(author.alias("src"), F.col("in_reply_to_status_id").alias("id"))
    posts = raw.select(author.alias("dst"), "id")
    # Copies and repeated replies go before the join, so that a post answered over and over is one row per author.
    met = replies.dropna().distinct().join(posts.dropna().distinct(), "id")
    return met.where("src <> dst").select("src", "dst").distinct()


def influence(links: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """The PageRank of all ``nodes`` (node) over distinct ``links`` (src, dst): (node, influence).

    A node without outgoing links counts as linking to all nodes.  That only
    scales the result, so it is left out here: every node starts with a weight
    of one and passes on ``damping`` times what it gained in the last round,
    and in the end all weights are divided by their sum.

    What is still to come after a round is at most the largest gain of that
    round times the weight itself, for every node.  Rounds go on until that
    gain is below ``tolerance``, which therefore bounds each node's relative
    error, however large the graph or small the weight.
    """
    shares = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    linked = links.select("src").union(links.select("dst")).distinct()
    # A node's link to itself carries its weight to the next round; the others carry gains.
    own = linked.select("src", F.col("src").alias("dst"), F.lit(None).cast("double").alias("share"))
    carried = links.join(shares, "src").select("src", "dst", "share").unionByName(own).checkpoint()
    weights = linked.select(F.col("src").alias("node"), F.lit(1.0).alias("gain"), F.lit(1.0).alias("weight"))
    largest = 1.0
    while largest > tolerance:
        for _ in range(ROUNDS_PER_CHECK):
            gain = F.coalesce(F.col("share") * F.col("gain"), F.lit(0.0))
            met = carried.join(weights, carried["src"] == weights["node"]).select(
                "dst", gain.alias("gain"), F.when(F.col("share").isNull(), F.col("weight")).otherwise(gain).alias("weight")
            )
            weights = met.groupBy(F.col("dst").alias("node")).agg(F.sum("gain").alias("gain"), F.sum("weight").alias("weight"))
        weights = weights.checkpoint()
        largest = weights.agg(F.max("gain")).first()[0] or 0.0
    found = nodes.join(weights.select("node", "weight"), "node", "left").na.fill(1.0, ["weight"])
    total = found.agg(F.sum("weight")).first()[0]
    return found.select("node", (F.col("weight") / F.lit(total)).alias("influence"))


def author_influence(raw: DataFrame) -> DataFrame:
    """Every author of ``raw`` by the replies to their posts: (screen_name, influence, repliers).

    Replies from authors who are much replied to themselves count for more;
    ``repliers`` is the number of other authors who replied.  Records without
    an author and replies to posts that ``raw`` doesn't have are left out.
    """
    links = reply_links(raw).checkpoint()
    authors = raw.select(F.col("user.screen_name").alias("node")).dropna().distinct()
    repliers = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("repliers"))
    found = influence(links, authors).join(repliers, "node", "left").na.fill(0, ["repliers"])
    return found.withColumnRenamed("node", "screen_name")
