import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagpulse.operators import extract, windows
from tagpulse.sources import schemas
from tagpulse.streaming import jobs, runner
from tagpulse.streaming.dedup import earliest_rows
from tests.conftest import tables_dir

STREAMED = [
    "post_stream_ingest", "stream_sliding_scores", "stream_tumbling_scores", "stream_leaderboard",
    "stream_checkpoint_resume", "trending_leaderboards", "keyword_top_tags", "capture_with_rate",
    "feed_redelivery_dedup", "landed_posts_ingest",
]


T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _post(i, second, text, user="ann", received=None):
    # Made-up posts for the test.
    created = T0 + dt.timedelta(seconds=second) if second is not None else None
    got = T0 + dt.timedelta(seconds=received if received is not None else (second or 0))
    return (i, created, got, text, (i, user, 10), "en", "web", None)


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(folder)


def _batch_volume(spark, rows):
    posts = extract.flatten_posts(spark.createDataFrame(rows, schemas.FEED))
    return windows.sliding_count(extract.occurrences(posts, ["created_at"]), "tag", 30, 2)


def test_stream_equals_table_across_restarts_and_late_rows(spark, tmp_path):
    feed = str(tmp_path / "feed")
    files = [
        [_post(1, 0, "#a #b hello"), _post(2, 1, "#a #a #c"), _post(3, 1, "Launch day #a", "bob")],
        [_post(4, 2, "#a  #B"), _post(5, 3, "#b, x#d #", "cy"), _post(6, 3, "no tags", "bob"), _post(7, 29, "#c\n#a", "cy")],
        [_post(8, 30, "#launch #b", "bob"), _post(9, 95, "#a"), _post(10, 95, ""), _post(11, None, "#ghost")],
    ]
    job = jobs.Job(spark, "test_stream", root=str(tmp_path / "job"))
    for rows in files:
        _write(spark, feed, rows)
        jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED, max_files=1), 30, 2, delay="0 seconds")
    # A tagless post far later moves the watermark past every window so far.
    _write(spark, feed, [_post(12, 5000, "quiet")])
    jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED, max_files=1), 30, 2, delay="0 seconds")
    got = spark.read.parquet(job.path("scores"))
    want = _batch_volume(spark, [r for f in files for r in f])
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    # A post behind the watermark is dropped and counted, and changes nothing.
    _write(spark, feed, [_post(13, 10, "#late", received=6000)])
    result = jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED, max_files=1), 30, 2, delay="0 seconds")
    assert result.late_rows == 1
    assert spark.read.parquet(job.path("scores")).exceptAll(want).count() == 0
    # Closing the input emits nothing new here but keeps the output whole.
    job.close_input()
    jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), 30, 2, delay="0 seconds")
    assert spark.read.parquet(job.path("scores")).count() == want.count()


@pytest.mark.parametrize("size", [4, 30, 60])
def test_windows_that_wait_for_late_posts_share_their_state(spark, tmp_path, size):
    feed, rows = str(tmp_path / "feed"), [_post(1, 0, "#a #b"), _post(2, 45, "#a #a"), _post(3, 61, "#c")]
    job = jobs.Job(spark, "test_shared", root=str(tmp_path / "job"))
    _write(spark, feed, rows)
    results = [jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), size, 2, delay="2 hours")]
    job.close_input()
    results.append(jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), size, 2, delay="2 hours"))
    posts = extract.flatten_posts(spark.createDataFrame(rows, schemas.FEED))
    want = windows.sliding_count(extract.occurrences(posts, ["created_at"]), "tag", size, 2)
    got = spark.read.parquet(job.path("scores"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    # Four panes of tags: each in a row of its own and in three rows of windows at most, not in one for every window.
    operators = [op for r in results for p in r.progress for op in p["stateOperators"] if op["operatorName"] != "dedupe"]
    assert sum(op["numRowsUpdated"] for op in operators) <= 4 + 4 * 3


def test_tag_volume_that_waits_for_late_posts_has_no_state_by_pane(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _write(spark, feed, [_post(1, 0, "#a"), _post(2, 40, "#b")])
    job = jobs.Job(spark, "volume", root=str(tmp_path / "job"))
    result = jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), 30, 2, delay="2 hours")
    assert [op["operatorName"] for op in result.progress[0]["stateOperators"]].count("stateStoreSave") == 1


def test_trending_windows_do_not_wait_in_the_state(spark, tmp_path):
    feed = str(tmp_path / "feed")
    job = jobs.Job(spark, "trending", root=str(tmp_path / "job"))
    assert jobs.deliver_trending(job, delay="1 minute").read("leaderboards") is None
    found = []
    # The last post has no tags, but shows that the windows a minute before it are complete.
    for posts in [_post(1, 0, "#a #b"), _post(2, 1, "#a", "bob")], [_post(3, 50, "#c"), _post(4, 70, "quiet")]:
        _write(spark, feed, posts)
        result = jobs.trending_job(job, runner.read_stream(spark, feed, schemas.FEED), delay="1 minute")
        assert {op["operatorName"] for p in result.progress for op in p["stateOperators"]} == {"dedupe"}
        boards = jobs.deliver_trending(job, delay="1 minute").read("leaderboards")
        found.append({(r.metric, r.window_end - E0_FEED, r.tag): (r.rank, r.score, r.total) for r in boards.collect()})
    assert found[0] == {} and {end for _, end, _ in found[1]} == {2, 4, 6, 8, 10}
    assert found[1]["users", 2, "#a"] == (1, 2, 2) and found[1]["activeness", 10, "#b"] == (2, 2, 2)
    job.close_input()
    jobs.trending_job(job, runner.read_stream(spark, feed, schemas.FEED), delay="1 minute")
    ledger = jobs.deliver_trending(job, delay="1 minute")
    boards = ledger.read("leaderboards").where("metric = 'volume'")
    ends = [r.window_end - E0_FEED for r in boards.where("rank = 1").orderBy("window_end").collect()]
    assert ends == [*range(2, 32, 2), *range(52, 82, 2)]
    lines = ledger.read("report_lines").where(f"metric = 'volume' AND window_end = {E0_FEED + 2}").orderBy("line_no").collect()
    assert [r.line for r in lines] == ["Top Volume Hashtags in past 30 seconds (2 total):", "#a (2 tweets)", "#b (1 tweets)"]


def test_posts_counted_at_processing_time_need_no_state(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _write(spark, feed, [_post(1, 0, "#a #b"), _post(2, 9000, "#a", "bob"), _post(3, None, "#a", "bob")])
    job = jobs.Job(spark, "processing", root=str(tmp_path / "job"))
    result = jobs.trending_job(job, runner.read_stream(spark, feed, schemas.FEED), processing_time=True)
    assert result.input_rows == 3 and not any(p["stateOperators"] for p in result.progress)
    job.close_input()
    jobs.trending_job(job, runner.read_stream(spark, feed, schemas.FEED), processing_time=True)
    boards = jobs.deliver_trending(job, delay="0 seconds").read("leaderboards").where("tag = '#a'")
    # Whenever they were created, all posts of a micro-batch are in the same windows.
    assert {(r.metric, r.score) for r in boards.collect()} == {("volume", 3), ("users", 2), ("activeness", 4)}


def test_small_files_of_a_backlog_share_a_micro_batch(spark, tmp_path, monkeypatch):
    feed = f"{tmp_path}/feed_posts.parquet"
    for i in range(4):
        _write(spark, feed, [_post(i, i, "#a")])
    runs, scores_job = [], jobs.scores_job
    monkeypatch.setattr(jobs, "scores_job", lambda *a, **k: runs.append(scores_job(*a, **k)))
    board = jobs.stream_checkpoint_resume(spark, str(tmp_path))
    assert board.agg(F.max("score")).first()[0] == 4
    assert [p["numInputRows"] // 2 for p in runs[0].progress if p["numInputRows"]] == [4]


def test_golden_window_of_ten_posts(spark, tmp_path):
    rows = [
        _post(1, 0, "#a #b hello"), _post(2, 1, "#a #a #c"), _post(3, 1, "Launch day #a", "bob"),
        _post(4, 2, "#a  #B"), _post(5, 3, "#b, x#d #", "cy"), _post(6, 3, "no tags launchpad", "bob"),
        _post(7, 29, "#c\n#a", "cy"), _post(8, 30, "#launch #b", "bob"), _post(9, 95, "#a"), _post(10, 95, "", "cy"),
    ]
    posts = extract.flatten_posts(spark.createDataFrame(rows, schemas.FEED))
    occ = extract.occurrences(posts, ["created_at", "screen_name"], with_weight=True)
    first = int(T0.timestamp()) + 30
    m = {r.tag: r for r in windows.sliding_author_metrics(occ, 30, 2).where(F.col("window_end") == first).collect()}
    assert {t: r.volume for t, r in m.items()} == {"#a": 5, "#": 1, "#B": 1, "#b": 1, "#b,": 1, "#c": 1, "#c\n#a": 1}
    assert m["#a"].users == 3 and m["#a"].activeness == 11 and m["#c"].activeness == 3 and m["#"].activeness == 2
    exact = {r.tag: r.score for r in windows.sliding_exact_users(occ, 30, 2).where(F.col("window_end") == first).collect()}
    assert exact["#a"] == 2
    assert windows.sliding_count(occ, "tag", 30, 2).count() == 151


def test_dedup_keeps_first_arrival_within_and_across_batches(spark, tmp_path):
    feed = str(tmp_path / "feed")
    # The redelivery of post 1 is stored before its first arrival in the same file.
    _write(spark, feed, [_post(1, 0, "again", received=50), _post(1, 0, "first", received=5), _post(2, 1, "x")])
    job = jobs.Job(spark, "test_dedup", root=str(tmp_path / "job"))
    jobs.dedup_job(job, runner.read_stream(spark, feed, schemas.FEED))
    _write(spark, feed, [_post(1, 0, "late copy", received=9000), _post(3, 2, "y")])
    jobs.dedup_job(job, runner.read_stream(spark, feed, schemas.FEED))
    got = {r.id: r.text for r in spark.read.parquet(job.path("posts")).collect()}
    assert got == {1: "first", 2: "x", 3: "y"}


def test_capture_archives_every_row_once_across_restarts(spark, tmp_path):
    from tagpulse.sources.archive import read_capture

    folder = tables_dir("odd")
    job = jobs.Job(spark, "test_capture", root=str(tmp_path / "job"))
    for _ in range(2):
        jobs.capture_job(job, jobs.feed_stream(spark, folder), prefix="cap")
    archived = read_capture(spark, job.path("archive"), "cap")
    feed = spark.read.schema(schemas.FEED).parquet(f"{folder}/feed_posts.parquet")
    back = archived.select(*schemas.FEED_COLUMNS)
    assert back.count() == feed.count()
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0
    names = archived.select(
        "batch_dir", F.unix_seconds("batch_time").alias("b"),
        (F.floor(F.unix_micros("received_at") / 600_000_000) * 600 + 600).alias("want"),
    )
    assert names.where((F.col("b") != F.col("want")) |
                       (F.col("batch_dir") != F.concat(F.lit("cap-"), (F.col("want") * 1000).cast("string")))).count() == 0


def test_landed_ingest_reads_each_file_once(spark, tmp_path):
    from tagpulse.operators import landed

    folder = tables_dir("sf0.01")
    job = jobs.Job(spark, "test_landed", root=str(tmp_path / "job"))
    first = jobs.landed_job(job, jobs.landed_stream(spark, folder))
    second = jobs.landed_job(job, jobs.landed_stream(spark, folder))
    assert first.input_rows > 0 and second.input_rows == 0
    checked = spark.read.parquet(job.path("checked"))
    lines = spark.read.parquet(f"{folder}/landed_lines.parquet")
    assert checked.count() == lines.count()
    rejected = landed.rejected_lines(checked.where(F.col("outcome") == "quarantine"))
    assert rejected.count() == checked.where(F.col("reason").isNotNull()).count() > 0


def test_progress_counts_every_line_that_was_read(spark, tmp_path):
    # Made-up lines.
    good, bad = '{"id": 1, "created_at": "Mon Mar 04 00:00:05 +0000 2024"}', "{"
    files = {"a": [good, bad, ""], "b": [bad], "c": [good, good], "d": [good]}
    job = jobs.Job(spark, "test_progress", root=str(tmp_path / "job"))
    assert jobs.deliver_progress(job).newest("files") is None
    for count, (name, lines) in enumerate(files.items(), 1):
        rows = [(name, number, T0, line) for number, line in enumerate(lines)]
        # A file whose lines land in two parts counts whole.
        spark.createDataFrame(rows, schemas.LANDED_LINE).repartition(2).write.mode("append").parquet(f"{tmp_path}/lines")
        if name != "b":
            for _ in range(2):
                jobs.landed_job(job, runner.read_stream(spark, f"{tmp_path}/lines", schemas.LANDED_LINE, max_files=1))
        found = {tuple(row) for row in jobs.deliver_progress(job).newest("files").collect()}
        read = [name for name in list(files)[:count] if name != "b" or count > 2]
        assert found == {(n, len(files[n]), files[n].count(good), len(files[n]) - files[n].count(good)) for n in read}


def test_state_partitions_follow_the_job_setting(spark, tmp_path):
    folder = tables_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        for run in (jobs.trending_job, lambda j, raw: jobs.scores_job(j, raw, 30, 2)):
            job = jobs.Job(spark, "test_parts", root=str(tmp_path / f"job{id(run)}"), state_partitions=3)
            result = run(job, jobs.feed_stream(spark, folder))
            ops = [op for p in result.progress for op in p.get("stateOperators", [])]
            assert ops and all(op["numShufflePartitions"] == 3 for op in ops)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_job_keeps_running_with_a_processing_time_trigger(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _write(spark, feed, [_post(1, 0, "#a #b"), _post(2, 1, "#a")])
    job = jobs.Job(spark, "test_trigger", root=str(tmp_path / "job"), trigger={"processingTime": "1 second"})
    jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), 30, 2, delay="0 seconds")
    (query,) = job.queries
    try:
        query.processAllAvailable()
        assert query.isActive
        _write(spark, feed, [_post(3, 5000, "quiet")])
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.window_end - E0_FEED, r.tag): r.score for r in spark.read.parquet(job.path("scores")).collect()}
    assert got[(2, "#a")] == 2 and got[(30, "#b")] == 1


@pytest.mark.parametrize("trigger", [None, {"processingTime": "1 second"}])
def test_late_posts_count_once_each_whatever_their_tags(spark, tmp_path, trigger):
    feed = str(tmp_path / "feed")
    batches = [
        [_post(1, 0, "#a"), _post(2, 100, "#b"), _post(3, None, "#a")],
        [_post(4, 10, "#a"), _post(5, 10, "#a"), _post(6, 11, "#a"), _post(7, 200, "x")],
        [_post(8, 10, "#a #b #c"), _post(9, 20, "no tags"), _post(10, 300, "x")],
    ]
    job = jobs.Job(spark, "test_late", root=str(tmp_path / "job"), trigger=trigger)
    counts = []
    try:
        for rows in batches:
            _write(spark, feed, rows)
            if not job.queries:
                result = jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED, max_files=1), 30, 2, "0 seconds")
            if job.queries:
                job.queries[0].processAllAvailable()
                (result,) = job.report()
            counts.append((result.input_rows, result.late_rows))
    finally:
        for query in job.queries:
            query.stop()
    assert counts == [(3, 0), (4, 3), (3, 2)]
    recorded = spark.read.json(job.path("runs"))
    assert recorded.agg(F.sum("late_rows")).first()[0] == 5


E0_FEED = int(T0.timestamp())


def test_ranking_waits_for_the_first_completed_window(spark, tmp_path):
    from tagpulse.streaming import scores

    feed = str(tmp_path / "feed")
    _write(spark, feed, [_post(1, 0, "#a")])
    job = jobs.Job(spark, "test_empty", root=str(tmp_path / "job"))
    jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), 30, 2, delay="1 hour")
    first = scores.rank_completed(spark, job.path("scores"), job.path("board"), 10)
    assert first is None or first.count() == 0
    job.close_input()
    jobs.scores_job(job, runner.read_stream(spark, feed, schemas.FEED), 30, 2, delay="1 hour")
    assert scores.rank_completed(spark, job.path("scores"), job.path("board"), 10).count() == 15
    assert scores.rank_completed(spark, job.path("scores"), job.path("board"), 10).count() == 0


def test_tables_stored_as_folders_stream_whole(spark, tmp_path):
    source = tables_dir("sf0.001")
    folder = str(tmp_path / "tables")
    feed = spark.read.parquet(f"{source}/feed_posts.parquet")
    feed.repartition(4).write.parquet(f"{folder}/feed_posts.parquet")
    got = jobs.stream_sliding_scores(spark, folder)
    want = jobs.stream_sliding_scores(spark, source)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_rows_wait_for_earlier_copies_outside_of_memory():
    def batches():
        for i in range(40):
            yield pa.RecordBatch.from_pydict({"id": [i, i // 2], "received_at": [i, 100 + i], "text": ["x" * 500_000, "y" * 500_000]})

    before, most, kept = pa.total_allocated_bytes(), 0, []
    for batch in earliest_rows("id", "received_at")(batches()):
        most = max(most, pa.total_allocated_bytes() - before)
        kept += batch.select(["id", "received_at"]).to_pylist()
    assert kept == [{"id": i, "received_at": i} for i in range(40)]
    assert most < 8_000_000
