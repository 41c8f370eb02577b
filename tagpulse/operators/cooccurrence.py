"""Tags used together in one post: pairs, first-degree neighbours,
neighbour volume and connected clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators import windows
from tagpulse.operators.components import connected_components
from tagpulse.operators.extract import distinct_tag_arrays


def post_pairs(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """One row per unordered pair of distinct tags of a post, ``tag_a < tag_b``.

    ``tagged`` has a ``tags`` array of distinct tags.  Pairs are built with
    array functions inside the row, so nothing is joined or grouped to form
    them.
    """
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a: F.transform(
                F.filter("tags", lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return (
        tagged.select(*keep, F.explode_outer(pairs).alias("pair"))
        .where(F.col("pair").isNotNull())
        .select(*keep, "pair.tag_a", "pair.tag_b")
    )


def sliding_pair_counts(posts: DataFrame, size: int, slide: int, time_col: str = "created_at") -> DataFrame:
    """Posts holding both tags of a pair, per window: (window_end, tag_a, tag_b, posts)."""
    windows.check_sizes(size, slide)
    tagged = distinct_tag_arrays(posts.where(F.col(time_col).isNotNull()), [time_col])
    pairs = post_pairs(tagged, [time_col])
    panes = pairs.groupBy(windows.pane(time_col, slide, pairs.isStreaming), "tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("n")
    )
    if panes.isStreaming or size == slide:
        counted = windows.by_window(panes, size, slide, ["tag_a", "tag_b"]).agg(F.sum("n").alias("n"))
    else:
        spans = panes.select("tag_a", "tag_b", *windows.covering(size, slide), "n")
        counted = windows.sums_of_spans(spans, ["tag_a", "tag_b"], slide, ["n"])
    return counted.select(
        windows.pane_end(counted, "win").alias("window_end"), "tag_a", "tag_b",
        F.col("n").cast("bigint").alias("posts"),
    )


def sliding_first_degree(posts: DataFrame, size: int, slide: int, time_col: str = "created_at") -> DataFrame:
    """Per (window, tag): the sorted distinct tags sharing a post with it, and their number.

    On a table the neighbours are gathered once per pane, and the windows are
    put together from the panes that they cover where these already are, so
    nothing is shuffled for every window.
    """
    if posts.isStreaming:
        return first_degree(sliding_pair_counts(posts, size, slide, time_col))
    windows.check_sizes(size, slide)
    tagged = distinct_tag_arrays(posts.where(F.col(time_col).isNotNull()), [time_col]).where(F.size("tags") > 1)
    each = tagged.select(windows.end_seconds(time_col, slide).alias("pane"), "tags", F.explode("tags").alias("tag"))
    linked = each.select("pane", "tag", F.explode(F.array_remove("tags", F.col("tag"))).alias("other"))
    panes = linked.groupBy("pane", "tag").agg(F.collect_set("other").alias("others"))

    # A tag used all the time is split into stretches; panes near an end are needed in two of them.
    stretch, reach = F.lit(windows.STRETCH_ENDS * slide), size - slide
    part = F.explode(F.sequence(F.floor(F.col("pane") / stretch), F.floor((F.col("pane") + F.lit(reach)) / stretch)))
    parted = panes.select("pane", "tag", "others", part.alias("part"))
    by_time = Window.partitionBy("tag", "part").orderBy("pane")
    held = parted.select(
        "tag", F.collect_list(F.struct("pane", "others")).over(by_time.rangeBetween(-reach, 0)).alias("held"),
        F.greatest("pane", F.col("part") * stretch).alias("first"),
        F.least(
            F.col("pane") + F.lit(reach), F.lead("pane").over(by_time) - F.lit(slide), (F.col("part") + 1) * stretch - F.lit(slide)
        ).alias("last"),
    ).where(F.col("first") <= F.col("last"))
    ends = held.select("tag", "held", F.explode(F.sequence("first", "last", F.lit(slide).cast("bigint"))).alias("window_end"))
    covered = F.filter("held", lambda pane: pane.pane > F.col("window_end") - F.lit(size))
    others = F.array_sort(F.array_distinct(F.flatten(F.transform(covered, lambda pane: pane.others))))
    return ends.select("window_end", "tag", others.alias("others")).withColumn("n", F.size("others").cast("bigint"))


def first_degree(pair_counts: DataFrame) -> DataFrame:
    """Per (window, tag): the sorted distinct tags sharing a post with it, and their number.

    Built from the window's pair counts, which are already distinct per
    window, so the collected list has no duplicates to carry.
    """
    both = pair_counts.select("window_end", F.col("tag_a").alias("tag"), F.col("tag_b").alias("other")).unionByName(
        pair_counts.select("window_end", F.col("tag_b").alias("tag"), F.col("tag_a").alias("other"))
    )
    grouped = both.groupBy("window_end", "tag").agg(F.array_sort(F.collect_list("other")).alias("others"))
    return grouped.select("window_end", "tag", "others", F.size("others").cast("bigint").alias("n"))


def neighbour_volume(posts: DataFrame, volume: DataFrame, slide: int, time_col: str = "created_at") -> DataFrame:
    """For each post and each of its distinct tags, the summed window volume of its other tags.

    The window is the one ending with the post's pane.  Each post row gets a
    row id (repeated records are separate posts); its distinct tags are
    joined to ``volume`` on (window_end, tag), and the post's total minus the
    tag's own volume is the answer.  The join is an equi-join on the window
    and tag; a hot tag's skew is split by adaptive execution, and the volume
    side is broadcast only when its measured size allows.
    """
    pane_end = (F.floor(F.unix_seconds(F.col(time_col)) / F.lit(slide)) * F.lit(slide) + F.lit(slide)).cast("bigint")
    tagged = distinct_tag_arrays(
        posts.where(F.col(time_col).isNotNull()).withColumn("_row", F.monotonically_increasing_id()),
        ["_row", "post_id", time_col],
    ).withColumn("window_end", pane_end)
    per_tag = tagged.select("_row", "post_id", "window_end", F.explode("tags").alias("tag"))
    joined = per_tag.join(volume.select("window_end", "tag", "score"), ["window_end", "tag"], "left")
    total = F.sum(F.coalesce(F.col("score"), F.lit(0))).over(Window.partitionBy("_row"))
    return joined.select(
        "post_id", "window_end", "tag",
        (total - F.coalesce(F.col("score"), F.lit(0))).cast("bigint").alias("neighbour_volume"),
    )


def tag_components(posts: DataFrame) -> DataFrame:
    """Connected clusters of the graph linking tags used in one post.

    Star edges (each tag to the smallest tag of its post) connect the same
    tags as all pairs would, with one edge per tag instead of one per pair.
    Returns (tag, component, size).
    """
    tagged = distinct_tag_arrays(posts, []).where(F.size("tags") > 0)
    hub = F.array_min("tags")
    edges = tagged.select(hub.alias("src"), F.explode("tags").alias("dst")).where(F.col("src") != F.col("dst"))
    edges = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).select("src", "dst")
    nodes = tagged.select(F.explode("tags").alias("node"))
    nodes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).select("node")
    linked = connected_components(edges)
    labelled = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labelled.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")
