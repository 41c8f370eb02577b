"""Windowed tag scores, computed in two levels.

A sliding window of ``size`` seconds every ``slide`` seconds is built from
tumbling panes of ``slide`` seconds: each row is reduced once into its pane,
and only the pane aggregates are copied into the ``size / slide`` windows
that cover them.  ``window()`` on the raw rows would copy every row that many
times; Catalyst does not share panes on its own.

On a table no pane is copied at all.  Its count enters the score at the
first window that covers it and leaves it after the last one, so two changes
for each pane, and their running sum, give the scores of all windows
(``sums_of_spans``).

A window ending at ``E`` covers ``[E - size, E)`` of the time column, aligned
to the epoch, and a row is produced for every window holding data.  Rows
with a null time are left out.  Every function here works on a table and on
a stream with a watermark on the time column; in both cases each level is a
hash aggregate with a partial (map-side) phase, so hot tags are combined
before any shuffle.

On a stream, panes and windows are ``window()`` structs, which carry the
watermark from one stateful aggregation to the next.  On a table they are
plain epoch-second ends (``BIGINT``): a long key hashes and compares much
more cheaply than a struct of two timestamps.  Only what doesn't add up over
panes, such as the largest value, is copied to its windows there, with
``explode(sequence(...))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions.timecols import window_end_seconds


def duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def check_sizes(size: int, slide: int) -> None:
    if slide <= 0 or size <= 0 or size % slide:
        raise ValueError(f"window size {size} must be a positive multiple of slide {slide}")


def end_seconds(time_col: str, width: int) -> Column:
    """End P of the epoch-aligned interval ``[P - width, P)`` holding the time, in seconds."""
    micros = F.unix_micros(F.col(time_col))
    step = F.lit(width * 1_000_000)
    return ((micros - F.pmod(micros, step)) / step * F.lit(width) + F.lit(width)).cast("bigint")


def pane(time_col: str, width: int, streaming: bool = True) -> Column:
    """The tumbling pane ``[P - width, P)`` holding the row.

    A ``window()`` struct on streams, its end in epoch seconds on tables.
    """
    if streaming:
        return F.window(F.col(time_col), duration(width)).alias("pane")
    return end_seconds(time_col, width).alias("pane")


def windows_over_panes(size: int, slide: int, streaming: bool = True) -> Column:
    """The sliding windows covering each pane, one output row per window."""
    if streaming:
        if size == slide:
            return F.window(F.col("pane"), duration(size)).alias("win")
        return F.window(F.col("pane"), duration(size), duration(slide)).alias("win")
    if size == slide:
        # Panes of width ``slide`` dividing ``size``: the window holding the pane.
        return (F.ceil(F.col("pane") / F.lit(size)) * F.lit(size)).cast("bigint").alias("win")
    last = F.col("pane") + F.lit(size - slide)
    return F.explode(F.sequence(F.col("pane"), last, F.lit(slide).cast("bigint"))).alias("win")


def _end(win: str, streaming: bool) -> Column:
    return window_end_seconds(win) if streaming else F.col(win)


def _timed(rows: DataFrame, time_col: str) -> DataFrame:
    return rows.where(F.col(time_col).isNotNull())


def finish(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    return df.select(
        _end("win", df.isStreaming).alias("window_end"),
        key,
        *[v.cast("bigint").alias(name) for name, v in values.items()],
    )


def pane_end(df: DataFrame, col: str = "pane") -> Column:
    """A pane or window column of ``df`` as its end in epoch seconds."""
    return _end(col, df.isStreaming)


def by_window(panes: DataFrame, size: int, slide: int, keys: list[str]):
    """Group pane rows by the windows covering them (and ``keys``)."""
    streaming = panes.isStreaming
    if streaming:
        return panes.groupBy(windows_over_panes(size, slide, True), *keys)
    spread = panes.select("*", windows_over_panes(size, slide, False)).drop("pane")
    return spread.groupBy("win", *keys)


# Window ends whose scores one task sums up for a key: a key used all the time is split into stretches of so many.
STRETCH_ENDS = 3600


def runs_of_spans(spans: DataFrame, keys: list[str], slide: int, columns: list[str]) -> DataFrame:
    """Sums of ``columns`` over the spans that hold each window end, as runs of equal sums: (*keys, first, last, *columns).

    A span, like a run, is a row of ``keys`` with the window ends from
    ``first`` to ``last``, both multiples of ``slide``.  Each is shuffled as
    two changes, or as four if it reaches into the next stretch.
    """
    stretch, step = F.lit(STRETCH_ENDS * slide), F.lit(slide)
    part = F.explode(F.sequence(F.floor(F.col("first") / stretch), F.floor(F.col("last") / stretch)))
    parted = spans.select(*keys, "first", "last", *columns, part.alias("part"))
    enters = F.greatest("first", F.col("part") * stretch)
    leaves = F.least(F.col("last") + step, (F.col("part") + 1) * stretch)
    changes = parted.select(
        *keys, "part", *columns,
        F.explode(F.array(
            F.struct(enters.alias("at"), F.lit(1).alias("sign")), F.struct(leaves.alias("at"), F.lit(-1).alias("sign"))
        )).alias("change"),
    ).select(*keys, "part", *columns, "change.*")
    # All changes at one end are peers, and the last of them has the time until the next change.
    in_order = Window.partitionBy(*keys, "part").orderBy("at")
    running = changes.select(
        *keys, "at", F.lead("at").over(in_order).alias("until"), F.sum("sign").over(in_order).alias("_open"),
        *(F.sum(F.col(c) * F.col("sign")).over(in_order).alias(c) for c in columns),
    ).where((F.col("_open") > 0) & (F.col("until") > F.col("at")))
    return running.select(*keys, F.col("at").alias("first"), (F.col("until") - step).alias("last"), *columns)


def ends_of_runs(runs: DataFrame, keys: list[str], slide: int, columns: list[str]) -> DataFrame:
    """A row for each window end of each run: (win, *keys, *columns)."""
    ends = F.explode(F.sequence("first", "last", F.lit(slide).cast("bigint")))
    return runs.select(ends.alias("win"), *keys, *columns)


def sums_of_spans(spans: DataFrame, keys: list[str], slide: int, columns: list[str]) -> DataFrame:
    """The sums of ``runs_of_spans`` for each window end: (win, *keys, *columns)."""
    return ends_of_runs(runs_of_spans(spans, keys, slide, columns), keys, slide, columns)


# Window ends that share one lower bound for the scores of their leaders.
BOUND_ENDS = 64


def leading_runs(runs: DataFrame, keys: list[str], slide: int, score: str, k: int) -> DataFrame:
    """Runs without those that can't be among the ``k`` highest scores of any window: (*keys, first, last, score).

    How many keys have which score is known from runs alone, so the k-th
    highest score of each window is found before any run is copied to its
    windows.  Ties with it stay.
    """
    alike = runs.groupBy(score, "first", "last").agg(F.count(F.lit(1)).alias("_n"))
    counts = sums_of_spans(alike, [score], slide, ["_n"])
    down = Window.partitionBy("win").orderBy(F.col(score).desc())
    leading = counts.withColumn("_higher", F.sum("_n").over(down) - F.col("_n")).where(F.col("_higher") < k)
    width = F.lit(BOUND_ENDS * slide)
    bounds = leading.groupBy(F.floor(F.col("win") / width).alias("_block")).agg(F.min(score).alias("_least"))

    blocks = F.explode(F.sequence(F.floor(F.col("first") / width), F.floor(F.col("last") / width)))
    cut = runs.select(*keys, "first", "last", score, blocks.alias("_block")).join(bounds, "_block").where(F.col(score) >= F.col("_least"))
    first = F.greatest("first", F.col("_block") * width).alias("first")
    last = F.least("last", (F.col("_block") + 1) * width - F.lit(slide)).alias("last")
    return cut.select(*keys, first, last, score)


def covering(size: int, slide: int) -> list[Column]:
    """The first and the last end of the windows that cover a pane."""
    return [F.col("pane").alias("first"), (F.col("pane") + F.lit(size - slide)).alias("last")]


def spans_of_largest(panes: DataFrame, keys: list[str], size: int, slide: int, value: str) -> DataFrame:
    """The windows in which each pane has the largest ``value`` of its keys: (*keys, first, last, value).

    Of equal values the latest counts.  ``panes`` has one row for each pane
    and keys.  A pane is compared with those that share a window with it, at
    most ``size / slide - 1`` on each side.
    """
    by_time = Window.partitionBy(*keys).orderBy("pane")
    reach, pair = size - slide, F.struct("pane", F.col(value).alias("value"))
    near = panes.select(
        *keys, "pane", value,
        F.collect_list(pair).over(by_time.rangeBetween(-reach, -slide)).alias("earlier"),
        F.collect_list(pair).over(by_time.rangeBetween(slide, reach)).alias("later"),
    )
    larger = F.array_max(F.transform(F.filter("earlier", lambda o: o.value > F.col(value)), lambda o: o.pane))
    as_large = F.array_min(F.transform(F.filter("later", lambda o: o.value >= F.col(value)), lambda o: o.pane))
    # greatest and least leave out nulls.
    first = F.greatest("pane", larger + F.lit(size)).alias("first")
    last = F.least(F.col("pane") + F.lit(reach), as_large - F.lit(slide)).alias("last")
    return near.select(*keys, first, last, value).where(F.col("first") <= F.col("last"))


def pane_counts(rows: DataFrame, key: str, width: int, time_col: str = "created_at") -> DataFrame:
    """Rows per (pane, key): columns pane, key, n."""
    return (
        _timed(rows, time_col)
        .groupBy(pane(time_col, width, rows.isStreaming), key)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sliding_count(
    rows: DataFrame, key: str, size: int, slide: int, time_col: str = "created_at",
    score: str = "score", together: bool = False,
) -> DataFrame:
    """Rows per key over each window: (window_end, key, score).

    ``together`` lets the windows of a stream wait for each other, which
    takes much less state (see ``sums_together``).
    """
    check_sizes(size, slide)
    if rows.isStreaming and together and size > slide:
        return sums_together(_timed(rows, time_col), time_col, key, size, slide, {score: F.lit(1)})
    panes = pane_counts(rows, key, slide, time_col)
    return sliding_sums(panes.withColumnRenamed("n", score), key, size, slide, [score])


def sliding_leaders(rows: DataFrame, key: str, size: int, slide: int, k: int, time_col: str = "created_at") -> DataFrame:
    """The scores of ``sliding_count`` on a table that can be among the ``k`` highest of their window: (window_end, key, score).

    For leaderboards over windows of many slides, where nearly all scores are
    far too low and copying them to every window would be most of the work.
    """
    check_sizes(size, slide)
    panes = pane_counts(rows, key, slide, time_col).withColumnRenamed("n", "score")
    runs = runs_of_spans(panes.select(key, *covering(size, slide), "score"), [key], slide, ["score"])
    leaders = ends_of_runs(leading_runs(runs, [key], slide, "score", k), [key], slide, ["score"])
    return finish(leaders, key, {"score": F.col("score")})


def tumbling_count(
    rows: DataFrame, key: str, size: int, time_col: str = "created_at", score: str = "score"
) -> DataFrame:
    """Rows per key in tumbling windows of ``size`` seconds: (window_end, key, score)."""
    win = pane(time_col, size, rows.isStreaming).alias("win")
    counted = _timed(rows, time_col).groupBy(win, key).agg(F.count(F.lit(1)).alias("n"))
    return finish(counted, key, {score: F.col("n")})


def pane_authors(occ: DataFrame, width: int, time_col: str = "created_at", key: str = "tag") -> DataFrame:
    """What each author adds to each pane and tag: (pane, tag, screen_name, n, w), with occurrences and their weight."""
    return (
        _timed(occ, time_col)
        .groupBy(pane(time_col, width, occ.isStreaming), key, "screen_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"))
    )


def pane_author_metrics(
    occ: DataFrame, width: int, time_col: str = "created_at", key: str = "tag"
) -> DataFrame:
    """Per (pane, tag): volume, distinct non-null authors and activeness.

    The first level groups by (pane, tag, author), which spreads a hot tag
    over its authors; the second counts the authors of each (pane, tag).
    Works on streams, where ``count_distinct`` is not supported.
    ``occ`` needs columns time_col, tag, screen_name and weight.
    """
    return pane_authors(occ, width, time_col, key).groupBy("pane", key).agg(
        F.sum("n").alias("volume"),
        F.count("screen_name").alias("users"),
        F.sum("w").alias("activeness"),
    )


# How many windows are kept in one row of state at most.
WINDOWS_TOGETHER = 16


def sums_together(rows: DataFrame, time_col: str, key: str, size: int, slide: int, columns: dict[str, Column]) -> DataFrame:
    """Sums over sliding windows of a stream that keeps several windows that follow each other in one row of state.

    ``rows`` may be posts, with their time, or panes: either enters two or
    three of these rows instead of ``size / slide``, and is added up there
    before it is shuffled, so posts need no state by pane.  The windows of a
    row are emitted at once, when the last of them is complete: up to
    ``size - slide`` seconds after the first.  Until then a late post counts.
    """
    together = min(size // slide, WINDOWS_TOGETHER)
    span, step = size + (together - 1) * slide, together * slide
    block = F.window(F.col(time_col), duration(span), duration(step)).alias("block")
    end = window_end_seconds(time_col) if time_col == "pane" else end_seconds(time_col, slide)
    spread = rows.select(block, key, end.alias("_end"), *(value.alias(c) for c, value in columns.items()))
    after = F.col("_end") - F.unix_seconds("block.start")
    held = [(after > i * slide) & (after <= i * slide + size) for i in range(together)]
    sums = [F.sum(F.when(inside, F.col(c))).alias(f"_{c}_{i}") for i, inside in enumerate(held) for c in columns]
    blocks = spread.groupBy("block", key).agg(*sums)
    found = F.array(*(
        F.struct(
            (F.unix_seconds("block.start") + F.lit(i * slide + size)).alias("window_end"),
            *(F.col(f"_{c}_{i}").cast("bigint").alias(c) for c in columns),
        ) for i in range(together)
    ))
    found_rows = blocks.select(key, F.inline(found)).where(F.coalesce(*columns).isNotNull())
    return found_rows.select("window_end", key, *columns)


def sliding_sums(panes: DataFrame, key: str, size: int, slide: int, columns: list[str]) -> DataFrame:
    """Sum pane columns over each sliding window: (window_end, key, *columns)."""
    check_sizes(size, slide)
    if panes.isStreaming or size == slide:
        windows = by_window(panes, size, slide, [key]).agg(*[F.sum(c).alias(c) for c in columns])
    else:
        windows = sums_of_spans(panes.select(key, *covering(size, slide), *columns), [key], slide, columns)
    return finish(windows, key, {c: F.col(c) for c in columns})


def sliding_author_metrics(occ: DataFrame, size: int, slide: int, time_col: str = "created_at") -> DataFrame:
    """(window_end, tag, volume, users, activeness) over each sliding window.

    ``users`` is the per-pane distinct author count summed over the window's
    panes: an author using a tag in every pane counts once per pane.
    """
    panes = pane_author_metrics(occ, slide, time_col)
    return sliding_sums(panes, "tag", size, slide, ["volume", "users", "activeness"])


def sliding_exact_users(occ: DataFrame, size: int, slide: int, time_col: str = "created_at") -> DataFrame:
    """True distinct non-null authors per (window, tag): (window_end, tag, score).

    Distinct counts do not add up over panes.  On a table each pane of an
    author therefore counts only for the windows that the author's next pane
    doesn't cover, so every window holds an author once.  On a stream
    (pane, tag, author) triples are copied into their windows and
    deduplicated there.  Both are keyed by the author, so a hot tag is spread
    over many tasks.
    """
    check_sizes(size, slide)
    per_pane = (
        _timed(occ, time_col)
        .groupBy(pane(time_col, slide, occ.isStreaming), "tag", "screen_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if not occ.isStreaming:
        by_author = Window.partitionBy("tag", "screen_name").orderBy("pane")
        first, last = covering(size, slide)
        until = F.least(last, F.lead("pane").over(by_author) - F.lit(slide))
        spans = per_pane.select("tag", "screen_name", first, until.alias("last")).groupBy("tag", "first", "last")
        users = sums_of_spans(spans.agg(F.count("screen_name").alias("n")), ["tag"], slide, ["n"])
        return finish(users, "tag", {"score": F.col("n")})
    per_window = by_window(per_pane, size, slide, ["tag", "screen_name"]).agg(F.count(F.lit(1)).alias("n"))
    counted = per_window.groupBy("win", "tag").agg(F.count("screen_name").alias("n"))
    return finish(counted, "tag", {"score": F.col("n")})


def sliding_reach(occ: DataFrame, size: int, slide: int, time_col: str = "created_at") -> DataFrame:
    """Summed followers of the distinct authors per (window, tag): (window_end, tag, score).

    An author counts once per window, with the most followers seen on the
    window's posts.  On a table each pane of an author therefore counts only
    for the windows in which no other pane of the author has more (or as many,
    later): they follow one another, so no pane is copied to its windows.
    Authors are reduced per pane first, and every level but the last is keyed
    by the author, so a hot tag is spread over many tasks.
    """
    check_sizes(size, slide)
    most = F.max("followers_count").alias("followers_count")
    keys = ["tag", "screen_name"]
    per_pane = _timed(occ, time_col).groupBy(pane(time_col, slide, occ.isStreaming), *keys).agg(most)
    if not occ.isStreaming:
        followers = F.when(F.col("screen_name").isNotNull(), F.coalesce("followers_count", F.lit(0))).otherwise(0)
        panes = per_pane.select(*keys, "pane", followers.alias("n"))
        spans = spans_of_largest(panes, keys, size, slide, "n").groupBy("tag", "first", "last").agg(F.sum("n").alias("n"))
        return finish(sums_of_spans(spans, ["tag"], slide, ["n"]), "tag", {"score": F.col("n")})
    per_author = by_window(per_pane, size, slide, keys).agg(most)
    reach = F.sum(F.when(F.col("screen_name").isNotNull(), F.coalesce("followers_count", F.lit(0))).otherwise(0))
    return finish(per_author.groupBy("win", "tag").agg(reach.alias("n")), "tag", {"score": F.col("n")})


def sliding_approx_distinct(
    rows: DataFrame, key: str | None, value: str, size: int, slide: int,
    time_col: str = "created_at", out: str = "estimate", lg_k: int = 12,
) -> DataFrame:
    """Estimated distinct ``value`` per (window, key) from mergeable HLL sketches.

    One sketch is built per pane and the window's sketches are unioned, so
    the panes are shared between windows just like the exact sums.  Memory
    per group is fixed by ``lg_k`` however hot the group is.
    """
    check_sizes(size, slide)
    keys = [key] if key else []
    panes = (
        _timed(rows, time_col)
        .groupBy(pane(time_col, slide, rows.isStreaming), *keys)
        .agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))
    )
    windows = by_window(panes, size, slide, keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    return windows.select(
        _end("win", windows.isStreaming).alias("window_end"),
        *keys,
        F.hll_sketch_estimate("sketch").cast("bigint").alias(out),
    )


def window_totals(scores: DataFrame, out: str = "total", partition: str = "window_end",
                  fill_empty: int | None = None) -> DataFrame:
    """Number of keys per window: the distinct-tag total of a leaderboard.

    With ``fill_empty`` (the slide in seconds), windows between the first
    and the last that hold no key get a row with total 0, as a live report
    prints a header for every slide.
    """
    totals = scores.groupBy(partition).agg(F.count(F.lit(1)).cast("bigint").alias(out))
    if fill_empty:
        totals = fill_empty_windows(totals, fill_empty, [out], partition)
    return totals


def fill_empty_windows(counts: DataFrame, step: int, columns: list[str], partition: str = "window_end") -> DataFrame:
    """Add a 0 row for every missing window end between the first and the last.

    The ends come from ``spark.range`` over the span, a distributed range
    whose size is the span divided by ``step``, not the number of rows.
    """
    span = counts.agg(F.min(partition).alias("lo"), F.max(partition).alias("hi")).first()
    if span is None or span["lo"] is None:
        return counts
    spark = counts.sparkSession
    ends = spark.range(int(span["lo"]), int(span["hi"]) + 1, int(step)).select(F.col("id").alias(partition))
    joined = ends.join(counts, partition, "left")
    return joined.select(partition, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
