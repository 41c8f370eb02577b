"""Leaderboards that are published on time and corrected when posts come late.

A window's board is published once, after ``wait`` seconds, and never revised.
Posts that arrive later still count: wherever they change a board, the
corrections name each affected tag with its published and its final place.

Every run archives what has landed, publishes the windows that are due and
brings the corrections up to date.  Each of the two steps has a ledger, so a
run that was cut short is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import extract, ranking, windows
from tagpulse.sources.archive import read_capture
from tagpulse.sources.parts import current_parts, replace_parts
from tagpulse.streaming import jobs
from tagpulse.streaming.delivery import Ledger

HOUR = 3600

CORRECTIONS = (
    "window_end BIGINT, tag STRING, published_rank INT, published_score BIGINT, final_rank INT, final_score BIGINT"
)


def _hour(end: str) -> Column:
    return F.floor(F.col(end) / F.lit(HOUR)).cast("bigint")


class CorrectedBoards:
    """The top ``k`` tags of every window of a feed, as published and as they turned out.

    ``root`` holds all that the job keeps: started again with the same root,
    it goes on where it stopped.  Windows are cut by ``created_at``; a post is
    on time for a window if it is received before the window's end plus
    ``wait``.  Files must land in the order in which their posts were received.
    """

    def __init__(self, spark: SparkSession, root: str, wait: int = 10, size: int = 30, slide: int = 2, k: int = 10):
        windows.check_sizes(size, slide)
        self.spark, self.root = spark, root
        self.wait, self.size, self.slide, self.k = wait, size, slide, k
        self.published = Ledger(spark, f"{root}/published")
        self.corrected = Ledger(spark, f"{root}/corrected")

    def run(self, feed: DataFrame, ended: bool = False) -> None:
        """Takes in what has landed in the stream ``feed``; once it has ``ended``, all windows are due."""
        job = jobs.Job(self.spark, "corrected_boards", root=self.root)
        jobs.capture_job(job, feed)
        before = self.corrected.last()
        # Microseconds of arrival up to which late posts have been dealt with.
        since = before.upto if before else None
        recent = read_capture(self.spark, job.path("archive"), start=None if since is None else since // 1_000_000)
        seen = recent.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if seen is None:
            return
        due = seen // 1_000_000 - self.wait
        if ended:
            last = self._tags(read_capture(self.spark, job.path("archive"))).agg(F.max("last")).first()[0]
            due = max(due, last or due)
        self._publish(due)
        self._correct(recent if since is None else recent.where(F.unix_micros("received_at") >= since))
        self.corrected.new_step().finish(seen)

    def _tags(self, archive: DataFrame) -> DataFrame:
        """Tag occurrences with the ends of the windows they fall into, ``pane`` to ``last``, and the first they are on time for."""
        posts = extract.flatten_posts(archive.where(F.col("created_at").isNotNull()), ["received_at"])
        occ = extract.occurrences(posts, ["created_at", "received_at"])
        pane = windows.end_seconds("created_at", self.slide)
        occ = occ.withColumn("_due", F.timestamp_micros(F.unix_micros("received_at") - self.wait * 1_000_000))
        on_time = F.greatest(pane, windows.end_seconds("_due", self.slide))
        return occ.select("created_at", "tag", pane.alias("pane"), (pane + self.size - self.slide).alias("last"), on_time.alias("first"))

    def _created(self, start: int | None, end: int) -> DataFrame:
        """Tags of the archived posts created in a range of seconds; batches without any are skipped by their statistics."""
        archive = read_capture(self.spark, f"{self.root}/archive").where(F.col("created_at") < F.timestamp_seconds(F.lit(end)))
        return self._tags(archive if start is None else archive.where(F.col("created_at") >= F.timestamp_seconds(F.lit(start))))

    def _publish(self, due: int) -> None:
        before = self.published.last()
        if before and due <= before.upto:
            return
        tags = self._created(before.upto - self.size if before else None, due)
        spans = tags.where("first <= last").groupBy("tag", "first", "last").agg(F.count(F.lit(1)).alias("score"))
        scores = windows.sums_of_spans(spans, ["tag"], self.slide, ["score"]).withColumnRenamed("win", "window_end")
        new = (F.col("window_end") <= due) & (F.col("window_end") > before.upto if before else F.lit(True))
        step = self.published.new_step()
        step.write("board", ranking.rank_within(scores.where(new), ["window_end"], k=self.k).select("window_end", "rank", "tag", "score"))
        step.finish(due)

    def _correct(self, recent: DataFrame) -> None:
        """Compares the boards of every hour that ``recent`` posts came late for with what was published."""
        upto = self.published.last().upto
        late = self._tags(recent).where((F.col("first") > F.col("pane")) & (F.col("pane") <= upto))
        hours = [row.hour for row in late.select(F.explode(F.array(_hour("pane"), _hour("last"))).alias("hour")).distinct().collect()]
        if not hours:
            return
        tags = self._created(min(hours) * HOUR - self.size, (max(hours) + 1) * HOUR)
        tags = tags.where(_hour("pane").isin(hours) | _hour("last").isin(hours))
        touched = _hour("window_end").isin(hours) & (F.col("window_end") <= upto)
        scores = windows.sliding_count(tags, "tag", self.size, self.slide).where(touched)
        final = ranking.rank_within(scores, ["window_end"], k=self.k)
        final = final.select("window_end", "tag", F.col("rank").alias("final_rank"), F.col("score").alias("final_score"))
        board = self.boards().where(touched)
        board = board.select("window_end", "tag", F.col("rank").alias("published_rank"), F.col("score").alias("published_score"))
        same = F.col("published_rank").eqNullSafe(F.col("final_rank")) & F.col("published_score").eqNullSafe(F.col("final_score"))
        found = board.join(final, ["window_end", "tag"], "full").where(~same)
        # Late posts only add to scores, so an hour that has corrections keeps some.
        replace_parts(found.withColumn("hour", _hour("window_end")), f"{self.root}/corrections", "hour")

    def boards(self) -> DataFrame | None:
        """All published boards: (window_end, rank, tag, score); None before the first."""
        return self.published.read("board")

    def corrections(self) -> DataFrame:
        """Each window and tag whose rank or score differs; a board without the tag has nulls."""
        folders = list(current_parts(self.spark, f"{self.root}/corrections").values())
        if not folders:
            return self.spark.createDataFrame([], CORRECTIONS)
        return self.spark.read.schema(CORRECTIONS).parquet(*folders)
