"""Trends of a feed that keeps landing, delivered as soon as they are complete.

Every run first archives what has landed since the last one, whole and
exactly once.  The archive then says how far the feed has come, and all
windows that ended by then are delivered in one step of a ledger:
leaderboards with their report lines, topic records, and the rate of every
capture batch.  A step reads the archive from its last windows on, so its
cost follows what is new and not the length of the feed, and no state is kept
but the archive and the ledger.

Windows are cut by the time at which posts were received, so none is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.timecols import epoch_seconds
from tagpulse.operators import batches, extract, keywords, ranking, windows
from tagpulse.sources import report, topic
from tagpulse.sources.archive import read_capture
from tagpulse.streaming import jobs
from tagpulse.streaming.delivery import Ledger

SIZE, SLIDE = 30, 2


class TrendService:
    """The trending, publishing and capture jobs over one feed.

    ``root`` holds the archive, its checkpoint and the ledger: a service
    started again with the same root goes on where the last one stopped.
    ``keyword_lists`` is read in every run, so changes take effect from the
    next windows on.  Topic records are also sent to ``topic_format`` if it
    is given; a crash between sending and the ledger's entry sends them
    again.
    """

    def __init__(self, spark: SparkSession, root: str, keyword_lists: DataFrame, stream: str = "publish", prefix: str = "cap",
                 k: int = 10, topic_k: int = 3, topic_format: str | None = None, topic_options: dict | None = None):
        self.spark, self.root, self.prefix = spark, root, prefix
        self.keyword_lists, self.stream = keyword_lists, stream
        self.k, self.topic_k = k, topic_k
        self.topic_format, self.topic_options = topic_format, topic_options
        self.ledger = Ledger(spark, f"{root}/delivered")

    def run(self, feed: DataFrame, ended: bool = False) -> bool:
        """Takes in what has landed in the stream ``feed`` and delivers the windows it completes.

        A window is complete once a post received at or after its end has
        been read, or the feed has ``ended``.  True if there was something to
        deliver.  A file of the feed counts as read from its first post on
        that is later than all before it.
        """
        job = jobs.Job(self.spark, "trend_service", root=self.root)
        jobs.capture_job(job, feed, self.prefix)
        last = self.ledger.last()
        since = last.upto if last else None
        archive = read_capture(
            self.spark, job.path("archive"), self.prefix, start=None if last is None else since - SIZE, extra="landed_file STRING"
        )
        files = archive.groupBy("landed_file").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        new = F.lit(True) if last is None else F.col("first") > F.timestamp_seconds(F.lit(since))
        seen = files.agg(F.max(epoch_seconds("last")).alias("upto"), F.count_if(new).alias("files")).first()
        if seen.upto is None:
            return False
        # The last windows that hold a post end within a capture batch of it.
        upto = seen.upto + batches.BATCH_SECONDS if ended else seen.upto
        if last and upto <= since:
            return False
        self._deliver(archive, since, upto, (last.inputs if last else 0) + seen.files)
        return True

    def _deliver(self, archive: DataFrame, since: int | None, upto: int, files: int) -> None:
        step = self.ledger.new_step()
        done = F.col("window_end") <= upto
        if since is not None:
            done = done & (F.col("window_end") > since)
            recent = archive.where(F.col("received_at") >= F.timestamp_seconds(F.lit(since - SIZE)))
        else:
            recent = archive
        posts = extract.flatten_posts(recent, ["received_at"])
        occ = extract.occurrences(posts, ["received_at", "screen_name"], with_weight=True)
        metrics = step.write("scores", windows.sliding_author_metrics(occ, SIZE, SLIDE, "received_at").where(done))
        boards = step.write("leaderboards", jobs.trending_boards(metrics, self.k))

        tracked = keywords.keyword_filter(recent, self.keyword_lists, self.stream)
        tagged = extract.occurrences(tracked, ["received_at"])
        volume = windows.tumbling_count(tagged, "tag", 1, "received_at").where(done)
        best = step.write("topic_board", ranking.top_k_with_totals(volume, self.topic_k))
        records = topic.topic_records(best)
        topic.publish(records, "parquet", step.path("topic"), mode="errorifexists")
        if self.topic_format:
            topic.publish(records, self.topic_format, options=self.topic_options)

        rate = batches.ingest_rate(batches.batch_counts(archive).where(done))
        rates = step.write("rate", rate)
        outputs = [
            boards.withColumnRenamed("metric", "output"),
            best.withColumn("output", F.lit("topic")),
            rates.select(
                F.lit("rate").alias("output"), "window_end", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("tag"),
                F.col("per_minute").alias("score"), F.col("n").alias("total"),
            ),
        ]
        columns = ["output", "window_end", "rank", "tag", "score", "total"]
        together = outputs[0].select(columns).unionByName(outputs[1].select(columns)).unionByName(outputs[2].select(columns))
        step.write("outputs", together.withColumn("file_no", F.lit(files).cast("bigint")))
        heads = best.select("window_end", "total").distinct()
        lines = jobs.trending_lines(boards).unionByName(
            report.report_lines(best, heads, report.PUBLISH_HEADER, None).withColumn("metric", F.lit("topic"))
        ).unionByName(report.rate_lines(rates).withColumn("metric", F.lit("rate")))
        step.write("report_lines", lines.withColumnRenamed("metric", "output"))
        step.finish(upto, files)

    def delivered(self, table: str = "outputs") -> DataFrame | None:
        """A table over all deliveries: ``outputs``, ``report_lines``, ``topic``, ``rate`` or ``scores``."""
        return self.ledger.read(table)
