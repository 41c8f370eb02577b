"""The streaming jobs, and runs of them over a folder of tables.

Each ``*_job`` function starts or restarts a job from its checkpoint and
returns when the available input is processed.  The query functions at the
end run a job over ``feed_posts`` (or ``landed_lines``) read as a stream,
close the input, and return the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import extract, keywords, landed, ranking, windows
from tagpulse.operators.batches import BATCH_SECONDS, batch_counts, batch_end, ingest_rate
from tagpulse.session import new_run_dir
from tagpulse.sources import report, schemas, topic
from tagpulse.sources.archive import batch_dir_name, read_capture
from tagpulse.sources.tables import read_keyword_lists
from tagpulse.streaming import runner, scores
from tagpulse.streaming.dedup import first_arrivals
from tagpulse.streaming.delivery import Ledger

DELAY = "5 hours"

#: Size of the files that one micro-batch of a backlog takes in.  Each micro-batch goes through all open windows, so
#: one for every small file would take far longer.
BACKLOG_BYTES = 256 << 20


def feed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """``feed_posts`` of a table folder read as a stream with the declared feed schema."""
    return runner.table_stream(spark, tables_dir, "feed_posts", schemas.FEED, max_files, max_bytes)


class Job:
    """Folders of one job: output table, checkpoint and clock.

    ``state_partitions`` fixes the number of state-store partitions of the
    job's stateful operators; it is read once, when the job first starts, and
    kept in the checkpoint afterwards.  None keeps the session's setting.

    ``trigger`` (the arguments of ``DataStreamWriter.trigger``) makes the
    job's queries keep running, e.g. ``{"processingTime": "2 seconds"}``;
    they are then kept in ``queries`` for the caller to monitor and stop, and
    ``report`` records what they did.  By default each query processes what is
    available and stops.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None,
                 state_partitions: int | None = None, trigger: dict | None = None):
        self.spark = spark
        self.trigger = trigger
        self.queries: list = []
        self.reported: dict = {}
        self.root = root or new_run_dir(spark, name)
        self.name = name
        self.clock = f"{self.root}/clock"
        self.state_partitions = state_partitions
        runner.make_clock_dir(spark, self.clock)
        self.runs: list[runner.RunResult] = []

    def settings(self, extra: dict[str, str] | None = None) -> dict[str, str]:
        """Settings for starting the job's stateful queries: RocksDB state, sized partitions."""
        out = dict(runner.ROCKSDB)
        out.update(extra or {})
        # A run that ends reports on all of its micro-batches, one that keeps running on those since the last report.
        out["spark.sql.streaming.numRecentProgressUpdates"] = str(10_000 if self.trigger else 2**31 - 1)
        if self.state_partitions:
            out["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return out

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def clock_stream(self) -> DataFrame:
        return runner.clock_stream(self.spark, self.clock)

    def close_input(self) -> None:
        runner.write_clock(self.spark, self.clock)

    def start(self, df: DataFrame, part: str, partition_by: list[str] | None = None,
              metered: bool = False) -> runner.RunResult:
        """Start one query writing ``df`` to table ``part``; wait for it unless it keeps running."""
        settings = self.settings()
        with runner.session_conf(self.spark, settings):
            q = runner.start_parquet(df, self.path(part), self.path("checkpoint"), partition_by=partition_by,
                                     name=self.name, trigger=self.trigger)
        if self.trigger:
            self.queries.append(q)
            self.reported[q.runId] = (metered, -1)
            return runner.run_available(q, wait=False, metered=metered)
        return self.record(runner.run_available(q, metered=metered))

    def report(self) -> list[runner.RunResult]:
        """Records what each running query did since the last report, late posts included.

        Call it at least every 10,000 micro-batches: Spark keeps no more of them.
        """
        found = []
        for q in self.queries:
            metered, after = self.reported[q.runId]
            result = runner.run_available(q, wait=False, metered=metered, after=after)
            self.reported[q.runId] = (metered, max([after, *(p["batchId"] for p in result.progress)]))
            found.append(self.record(result))
        return found

    def record(self, result: runner.RunResult) -> runner.RunResult:
        """Append one row per run to ``runs``: micro-batches, input rows and rows dropped as late."""
        self.runs.append(result)
        row = [(len(self.runs) - 1, result.batches, result.input_rows, result.late_rows)]
        self.spark.createDataFrame(row, "run INT, batches INT, input_rows BIGINT, late_rows BIGINT") \
            .coalesce(1).write.mode("append").json(self.path("runs"))
        return result


def posts_of(raw: DataFrame) -> DataFrame:
    return extract.flatten_posts(raw)


# --- Jobs -----------------------------------------------------------------


def scores_job(job: Job, raw: DataFrame, size: int, slide: int, delay: str = DELAY) -> runner.RunResult:
    """Tag volume windows of a post stream, appended to ``scores``."""
    df = scores.tag_scores(posts_of(raw), job.clock_stream(), size, slide, delay)
    return job.start(df, "scores", metered=True)


def trending_job(job: Job, raw: DataFrame, delay: str = DELAY, processing_time: bool = False) -> runner.RunResult:
    """The tags and author of every post, appended to ``tagged``; ``deliver_trending`` makes boards of them.

    With ``processing_time`` posts count at the time of the engine's
    micro-batch instead of their creation time, and none is late.
    """
    posts = posts_of(raw)
    if processing_time:
        df = scores.tagged_posts(scores.stamp_processing_time(posts), job.clock_stream(), time_col="processed_at")
    else:
        df = scores.tagged_posts(posts, job.clock_stream(), delay)
    return job.start(df, "tagged", metered=not processing_time)


def keyword_job(job: Job, raw: DataFrame, regex: str | None, delay: str = DELAY) -> runner.RunResult:
    """Per-second tag volume of keyword-matching posts, appended to ``scores``."""
    df = scores.keyword_tag_scores(posts_of(raw), job.clock_stream(), regex, 1, delay)
    return job.start(df, "scores", metered=True)


def capture_job(job: Job, raw: DataFrame, prefix: str = "cap") -> runner.RunResult:
    """Archive every record whole under ``<prefix>-<batch end ms>``, by arrival batch, with the file it came from."""
    end = batch_end("received_at", BATCH_SECONDS)
    df = raw.withColumns({
        "landed_file": F.input_file_name(), "batch_time": F.timestamp_seconds(end), "batch_dir": batch_dir_name(prefix, end),
    })
    return job.start(df, "archive", partition_by=["batch_dir"])


def dedup_job(job: Job, raw: DataFrame) -> runner.RunResult:
    """The first arrival of every post id, appended to ``posts``; seen ids live in the checkpoint."""
    return job.start(first_arrivals(raw), "posts")


def landed_job(job: Job, lines: DataFrame) -> runner.RunResult:
    """Check every landed line; valid posts and rejected lines go to one table by ``outcome``."""
    checked = landed.check_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    return job.start(checked, "checked", partition_by=["outcome"])


def deliver_progress(job: Job) -> Ledger:
    """Writes how many lines of each landed file the ingest has checked so far, and how many of them are valid.

    The counts come from what the ingest wrote, which holds each line that it
    read exactly once, so they are right wherever the job was stopped.  Only
    the column of file names is read.  The newest ``files`` table counts.
    """
    ledger = Ledger(job.spark, job.path("progress"))
    checked = scores.table_or_none(job.spark, job.path("checked"))
    if checked is not None:
        # Valid lines are in a partition of their own, so the reason needn't be read.
        outcome = F.when(F.col("outcome") != "valid", F.lit("rejected"))
        step = ledger.new_step()
        files = step.write("files", landed.file_progress(checked.select("file_name", outcome.alias("reason"))))
        step.finish(files.agg(F.sum("lines")).first()[0] or 0)
    return ledger


# --- Runs over a table folder ----------------------------------------------


def _feed_job(spark: SparkSession, tables_dir: str, name: str) -> Job:
    return Job(spark, name, state_partitions=runner.partitions_for(spark, f"{tables_dir}/feed_posts.parquet"))


def _scores_run(spark: SparkSession, tables_dir: str, name: str, size: int, slide: int) -> Job:
    job = _feed_job(spark, tables_dir, name)
    scores_job(job, feed_stream(spark, tables_dir), size, slide)
    job.close_input()
    scores_job(job, feed_stream(spark, tables_dir), size, slide)
    return job


def post_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed read as a stream and flattened into posts, written and read back."""
    job = Job(spark, "post_stream_ingest")
    raw = feed_stream(spark, tables_dir).withWatermark("created_at", DELAY)
    flat = extract.flatten_posts(raw, ["received_at", "lang", "source"])
    job.start(flat, "posts")
    return spark.read.parquet(job.path("posts")).select(
        "post_id", "created_at", "received_at", "screen_name", "text", "lang", "source"
    )


def stream_sliding_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 s / 2 s tag volume computed on the feed stream; late-row counts go to ``runs``."""
    job = _scores_run(spark, tables_dir, "stream_sliding_scores", 30, 2)
    return spark.read.parquet(job.path("scores")).select("window_end", "tag", "score")


def stream_tumbling_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute tumbling tag volume computed on the feed stream."""
    job = _scores_run(spark, tables_dir, "stream_tumbling_scores", 600, 600)
    return spark.read.parquet(job.path("scores")).select("window_end", "tag", "score")


def stream_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` of each completed 30 s window of the feed stream, with totals."""
    job = _scores_run(spark, tables_dir, "stream_leaderboard", 30, 2)
    scores.rank_completed(spark, job.path("scores"), job.path("leaderboard"), k)
    return scores.read_board(spark, job.path("leaderboard")).select("window_end", "rank", "tag", "score", "total")


def stream_checkpoint_resume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The streaming leaderboard stopped after each run and restarted from its checkpoint.

    Each run processes what is available and stops; the leaderboard step runs
    after each one.  The union of all runs' output is the leaderboard.
    """
    job = _feed_job(spark, tables_dir, "stream_checkpoint_resume")
    for close in (False, False, True):
        if close:
            job.close_input()
        scores_job(job, feed_stream(spark, tables_dir, max_bytes=BACKLOG_BYTES), 30, 2)
        scores.rank_completed(spark, job.path("scores"), job.path("leaderboard"), k)
    return scores.read_board(spark, job.path("leaderboard")).select("window_end", "rank", "tag", "score", "total")


METRICS = [
    ("volume", report.VOLUME_HEADER, report.TWEETS_ENTRY),
    ("users", report.USERS_HEADER, report.USERS_ENTRY),
    ("activeness", report.ACTIVENESS_HEADER, report.ACTIVENESS_ENTRY),
]


def trending_boards(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Leaderboards of the three metrics of whole windows, with totals.

    The distinct-tag total of a window is the same for every metric, so it
    is counted once and joined to each metric's top ``k``.
    """
    totals = windows.window_totals(metrics)
    boards = []
    for metric, _, _ in METRICS:
        s = metrics.select("window_end", "tag", F.col(metric).alias("score"))
        board = ranking.rank_within(s, ["window_end"], k=k).join(totals, "window_end").withColumn("metric", F.lit(metric))
        boards.append(board.select("metric", "window_end", "rank", "tag", "score", "total"))
    return boards[0].unionByName(boards[1]).unionByName(boards[2])


def trending_lines(boards: DataFrame) -> DataFrame:
    """The report lines of stored ``trending_boards``."""
    lines = []
    for metric, header, entry in METRICS:
        board = boards.where(F.col("metric") == metric)
        lines.append(report.report_lines(board, board.where("rank = 1"), header, entry, extra=["metric"]))
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def deliver_trending(job: Job, k: int = 10, delay: str = DELAY) -> Ledger:
    """Writes boards and report lines of the windows of the trending job that were completed since the last call.

    A window is complete once a post was created ``delay`` after its end.
    The job may be running.  Each window is delivered once; see ``delivery``.
    """
    ledger = Ledger(job.spark, job.path("delivered"))
    last = ledger.last()
    since = last.upto if last else None
    tagged = scores.table_or_none(job.spark, job.path("tagged"))
    upto = scores.complete_upto(tagged, delay) if tagged is not None else None
    if upto is not None and (since is None or upto > since):
        step = ledger.new_step()
        metrics = step.write("scores", scores.trending_metrics(tagged, 30, 2, since, upto))
        boards = step.write("leaderboards", trending_boards(metrics, k))
        step.write("report_lines", trending_lines(boards))
        step.finish(upto)
    return ledger


def _trending_run(job: Job, tables_dir: str, k: int, delay: str = DELAY, **how) -> DataFrame:
    """Runs the job over the feed, restarts it once to close the input, and delivers after each run."""
    for close in (False, True):
        if close:
            job.close_input()
        trending_job(job, feed_stream(job.spark, tables_dir, max_bytes=BACKLOG_BYTES), delay, **how)
        ledger = deliver_trending(job, k, delay)
    return ledger.read("leaderboards")


def trending_leaderboards(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Trending job on the feed stream: three leaderboards, totals and report lines, each window when complete."""
    return _trending_run(_feed_job(spark, tables_dir, "trending_leaderboards"), tables_dir, k)


def processing_time_trending(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Trending leaderboards over processing-time windows of the feed stream.

    Rows are stamped with their micro-batch's processing time, so each
    micro-batch falls into one 2 s pane, as the live receiver's batches did;
    windows close once processing time has moved on.  Results depend on when
    the job runs.
    """
    job = _feed_job(spark, tables_dir, "processing_time_trending")
    return _trending_run(job, tables_dir, k, delay="0 seconds", processing_time=True)


def deliver_topic(job: Job, k: int = 3, topic_format: str = "parquet", topic_options: dict | None = None) -> Ledger:
    """Sends the top ``k`` tags of the seconds that the keyword job completed since the last call.

    Records go out in rank order.  A Parquet copy of them and a header line
    per second are kept; another ``topic_format``, such as Kafka, gets them
    too, again if the process stops before the step is entered.
    """
    ledger = Ledger(job.spark, job.path("delivered"))
    last = ledger.last()
    new = scores.new_windows(job.spark, job.path("scores"), last.upto if last else None)
    if new:
        volume, upto = new
        step = ledger.new_step()
        board = step.write("board", ranking.top_k_with_totals(volume, k))
        records = topic.topic_records(board)
        topic.publish(records, "parquet", step.path("topic"), mode="errorifexists")
        if topic_format != "parquet":
            topic.publish(records, topic_format, options=topic_options)
        totals = board.select("window_end", "total").distinct()
        step.write("report_lines", report.report_lines(board, totals, report.PUBLISH_HEADER, None))
        step.finish(upto)
    return ledger


def keyword_top_tags(spark: SparkSession, tables_dir: str, stream: str = "publish", k: int = 3,
                     topic_format: str = "parquet", topic_options: dict | None = None) -> DataFrame:
    """Each second's top ``k`` tags of the keyword-matching feed, sent as topic records once the second is complete."""
    regex = keywords.stream_patterns(read_keyword_lists(spark, tables_dir)).get(stream)
    job = _feed_job(spark, tables_dir, "keyword_top_tags")
    for close in (False, True):
        if close:
            job.close_input()
        keyword_job(job, feed_stream(spark, tables_dir), regex)
        ledger = deliver_topic(job, k, topic_format, topic_options)
    totals = ledger.read("board").select("window_end", "rank", "total")
    return ledger.read("topic").join(totals, ["window_end", "rank"])


def capture_with_rate(spark: SparkSession, tables_dir: str, prefix: str = "cap") -> DataFrame:
    """Archive the feed stream in 10-minute arrival batches and report each batch's rate.

    The capture is restarted once from its checkpoint; the second run finds
    nothing new, so no row is archived twice.  The rate of each batch is
    counted from the archive itself.
    """
    job = Job(spark, "capture_with_rate")
    capture_job(job, feed_stream(spark, tables_dir), prefix)
    capture_job(job, feed_stream(spark, tables_dir), prefix)
    rate = ingest_rate(batch_counts(read_capture(spark, job.path("archive"), prefix)))
    report.write_lines(report.rate_lines(rate), job.path("report_lines"))
    return rate


def feed_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed stream without redeliveries and repeats: each id's first arrival."""
    job = _feed_job(spark, tables_dir, "feed_redelivery_dedup")
    dedup_job(job, feed_stream(spark, tables_dir))
    dedup_job(job, feed_stream(spark, tables_dir))
    return spark.read.parquet(job.path("posts")).select(*schemas.FEED_COLUMNS)


def landed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return runner.table_stream(spark, tables_dir, "landed_lines", schemas.LANDED_LINE, max_files)


def landed_posts_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read as a stream and checked; valid posts, with rejects quarantined."""
    job = Job(spark, "landed_posts_ingest")
    landed_job(job, landed_stream(spark, tables_dir))
    landed_job(job, landed_stream(spark, tables_dir))
    checked = spark.read.parquet(job.path("checked"))
    return landed.valid_posts(checked.where(F.col("outcome") == "valid"))


# Queries of this module that run over a folder of tables.
QUERIES = (
    "post_stream_ingest",
    "stream_sliding_scores",
    "stream_tumbling_scores",
    "stream_leaderboard",
    "stream_checkpoint_resume",
    "trending_leaderboards",
    "processing_time_trending",
    "keyword_top_tags",
    "capture_with_rate",
    "feed_redelivery_dedup",
    "landed_posts_ingest",
)
