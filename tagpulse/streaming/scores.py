"""Streaming tag scores and their leaderboards.

Scores are computed by a stateful streaming query in append mode: each
(window, tag) row is written once, when the watermark passes the window's
end, to a Parquet table whose commit log makes the write exactly once.
Ranking needs every row of a window, which append mode delivers together,
so the leaderboard step ranks the windows of that table that it has not
ranked yet and adds them in a step that counts once complete.  Completed windows
arrive in window order (the watermark only moves forward), so "not ranked
yet" is simply "later than the last ranked window".

The trending boards keep no scores in the state of a stream: it writes the tags
of each post, and windows are added up from these once they are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.keywords import matches
from tagpulse.functions.tags import tag_array, tag_count
from tagpulse.operators import extract, ranking, windows
from tagpulse.streaming.runner import with_clock


def with_late_meter(windowed: DataFrame, timed: DataFrame, slide: int, time_col: str) -> DataFrame:
    """``windowed`` with a branch that makes Spark count every late post of ``timed``, and adds no row.

    Aggregations count late rows after they have been combined by tag.  The
    branch looks at the posts themselves: it drops repeated panes, and before
    that every post whose pane is closed, which is what the progress reports.
    Its state is one row for each open pane.
    """
    panes = timed.where(F.col(time_col).isNotNull()).select(F.window(time_col, windows.duration(slide)).alias("pane"))
    # Never true, but only known when it runs: a plain false would remove the branch.
    none = panes.dropDuplicates(["pane"]).where(F.rand() > 1)
    return windowed.unionByName(none.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in windowed.schema)))


def may_wait(spark: SparkSession, delay: str, size: int) -> bool:
    """Whether windows may be emitted a few at once: where late posts are waited for so long that ``size`` seconds hardly matter.

    Only then are many windows open at a time.
    """
    seconds = spark.sql(f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL '{delay}')").first()[0]
    return seconds >= 60 * size


def tag_scores(posts: DataFrame, clock: DataFrame, size: int, slide: int, delay: str,
               time_col: str = "created_at") -> DataFrame:
    """(window_end, tag, score) of tag volume on a stream, one row per completed window and tag."""
    timed = with_clock(posts.select(time_col, "text"), clock, time_col, delay)
    occ = extract.occurrences(timed, [time_col])
    if size == slide:
        counts = windows.tumbling_count(occ, "tag", size, time_col=time_col)
    else:
        counts = windows.sliding_count(occ, "tag", size, slide, time_col=time_col, together=may_wait(posts.sparkSession, delay, size))
    return with_late_meter(counts, timed, slide, time_col)


def keyword_tag_scores(posts: DataFrame, clock: DataFrame, regex: str | None, size: int, delay: str) -> DataFrame:
    """Tumbling tag volume of the posts matching a keyword regex, on a stream.

    Non-matching posts keep their row with the text masked out instead of
    being filtered: a filter would be pushed below the watermark, and posts
    it drops would no longer move event time forward.
    """
    masked = posts.select("created_at", F.when(matches("text", regex), F.col("text")).alias("text"))
    return tag_scores(masked, clock, size, size, delay)


def tagged_posts(posts: DataFrame, clock: DataFrame, delay: str | None = None, time_col: str = "created_at") -> DataFrame:
    """(counted_at, screen_name, tags) of every post of a stream, tagless ones and clock rows included.

    Nothing waits in the stream's state: ``trending_metrics`` adds up the
    windows of the table that this is written to.  With a ``delay`` posts that
    come later than that are counted in the progress.
    """
    timed = with_clock(posts.select(time_col, "screen_name", "text"), clock, time_col, delay or "0 seconds")
    tagged = timed.select(F.col(time_col).alias("counted_at"), "screen_name", tag_array("text").alias("tags"))
    return with_late_meter(tagged, timed, 2, time_col) if delay else tagged


def complete_upto(tagged: DataFrame, delay: str) -> int | None:
    """The second up to which the windows of ``tagged_posts`` are complete, ``delay`` before the latest post; None without posts."""
    return tagged.select(F.unix_seconds(F.max("counted_at") - F.expr(f"INTERVAL '{delay}'"))).first()[0]


def trending_metrics(tagged: DataFrame, size: int, slide: int, since: int | None, upto: int) -> DataFrame:
    """(window_end, tag, volume, users, activeness) of the windows that end after ``since``, up to ``upto``."""
    due = F.col("window_end") <= upto
    tagged = tagged.where(F.col("counted_at") < F.timestamp_seconds(F.lit(upto)))
    if since is not None:
        due = due & (F.col("window_end") > since)
        tagged = tagged.where(F.col("counted_at") >= F.timestamp_seconds(F.lit(since - size)))
    occ = tagged.select("counted_at", "screen_name", tag_count("tags").alias("weight"), F.explode("tags").alias("tag"))
    return windows.sliding_author_metrics(occ, size, slide, "counted_at").where(due)


def stamp_processing_time(posts: DataFrame, col: str = "processed_at") -> DataFrame:
    """Stamp every row with its micro-batch's processing time.

    ``current_timestamp()`` is fixed per micro-batch, so windowing on it cuts
    the stream exactly where the engine cut its batches, as a receiver that
    batches rows on arrival would.
    """
    return posts.withColumn(col, F.current_timestamp())


def table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while it has no data files yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    try:
        return spark.read.parquet(path)
    except Exception as err:
        # A sink that has committed no file yet has no schema to read.
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def new_windows(spark: SparkSession, scores_path: str, after: int | None) -> tuple[DataFrame, int] | None:
    """The windows of a score table that end after ``after``, and the last of them; None if there are none."""
    table = table_or_none(spark, scores_path)
    if table is None:
        return None
    rows = table if after is None else table.where(F.col("window_end") > after)
    last = rows.agg(F.max("window_end")).first()[0]
    return None if last is None else (rows.where(F.col("window_end") <= last), last)


def _steps(spark: SparkSession, board_path: str) -> dict[int, bool]:
    """The numbered steps of a board, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(board_path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    steps = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("step-")]
    return {int(path.getName()[5:]): fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) for path in steps}


def read_board(spark: SparkSession, board_path: str) -> DataFrame | None:
    """All ranked windows of a board, each once; None before the first step.

    A step that a crash left half-written is passed over.
    """
    whole = [f"{board_path}/step-{number}" for number, done in sorted(_steps(spark, board_path).items()) if done]
    return spark.read.parquet(*whole) if whole else None


def rank_completed(spark: SparkSession, scores_path: str, board_path: str, k: int,
                   score: str = "score", key: str = "tag") -> DataFrame | None:
    """Rank the completed windows of a score table not ranked before; add their top ``k`` to the board.

    Returns the rows added (None when the score table has no data yet).  Each
    call writes a step of its own, which counts only once it is complete: a
    call after a crash ranks the same windows again, and one without new
    windows adds none.
    """
    table = table_or_none(spark, scores_path)
    if table is None:
        return None
    scores = table.select("window_end", key, F.col(score).alias("score"))
    ranked = read_board(spark, board_path)
    last = ranked.agg(F.max("window_end")).first()[0] if ranked is not None else None
    if last is not None:
        scores = scores.where(F.col("window_end") > F.lit(last))
    step = f"{board_path}/step-{max(_steps(spark, board_path), default=-1) + 1}"
    board = ranking.top_k_with_totals(scores, k, key=key).select("window_end", "rank", key, "score", "total")
    board.write.parquet(step)
    return spark.read.parquet(step)
