import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tagpulse.sources import schemas, topic
from tagpulse.streaming import runner
from tagpulse.streaming.delivery import Step
from tagpulse.streaming.service import TrendService

START = 1_709_510_400
LISTS = "keyword_id BIGINT, stream_name STRING, keyword STRING, removed_at TIMESTAMP"


def _post(number, second, text, name="ann"):
    # Made-up posts for the test.  Their creation time plays no part.
    received = dt.datetime.fromtimestamp(START + second, dt.timezone.utc)
    return (number, None, received, text, (number, name, 10), "en", "web", None)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root, ended=False, **how):
    lists = spark.createDataFrame([(1, "publish", "tide", None), (2, "other", "calm", None)], LISTS)
    service = TrendService(spark, f"{root}/job", lists, **how)
    service.run(runner.read_stream(spark, f"{root}/feed", schemas.FEED, max_files=1), ended)
    return service


def _expected(posts, k=10):
    """All outputs counted post by post."""
    windows, seconds, batches = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter), Counter()
    seen = set()
    for _, _, received, text, (_, name, _), *_ in posts:
        at = received.timestamp()
        batches[int(at // 600 + 1) * 600] += 1
        tags = [piece for piece in (text or "").split(" ") if piece.startswith("#")]
        if "tide" in (text or "").split(" "):
            seconds[int(at) + 1].update(tags)
        for tag in tags:
            pane = int(at // 2 + 1) * 2
            new = name is not None and (pane, tag, name) not in seen
            seen.add((pane, tag, name))
            for end in range(pane, pane + 30, 2):
                for metric, score in (("volume", 1), ("users", int(new)), ("activeness", len(tags))):
                    windows[end][metric][tag] += score
    found = [("rate", end, 1, None, n // 10, n) for end, n in batches.items()]
    boards = [(metric, end, board, k) for end, metrics in windows.items() for metric, board in metrics.items()]
    for output, end, board, most in boards + [("topic", end, board, 3) for end, board in seconds.items()]:
        ranked = sorted(board.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
        found += [(output, end, rank, tag, score, len(board)) for rank, (tag, score) in enumerate(ranked, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("crash", [False, True])
def test_every_window_is_delivered_once_when_complete(spark, tmp_path, monkeypatch, crash):
    rng = random.Random(5)
    texts = [None, "", "calm", "tide #a", "#a #b tide", "#b #b #c", "#ü x#y tide", "#"]
    ends = [0, 55, 56.5, 700, 1900]
    files = [
        [_post(rng.randrange(99), at, rng.choice(texts), rng.choice(["ann", "bob", None]))
         for at in sorted(rng.uniform(a, min(b, a + 60)) for _ in range(60))]
        for a, b in zip(ends, ends[1:])
    ]
    for number, rows in enumerate(files, 1):
        _land(spark, f"{tmp_path}/feed", rows)
        if crash:
            with monkeypatch.context() as m:
                m.setattr(Step, "finish", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    _run(spark, tmp_path)
        service = _run(spark, tmp_path)
        last = max(row[2] for row in rows).timestamp()
        # All that is complete by now, and nothing else.
        whole = [x for x in _expected([row for some in files[:number] for row in some]) if x[1] <= last]
        found = service.delivered().collect()
        assert sorted((tuple(row)[:6] for row in found), key=str) == whole
        assert max(row.file_no for row in found) == number
    _run(spark, tmp_path, ended=True)
    service = _run(spark, tmp_path, ended=True)
    everything = [row for some in files for row in some]
    assert sorted((tuple(row)[:6] for row in service.delivered().collect()), key=str) == _expected(everything)
    assert service.spark.read.parquet(f"{tmp_path}/job/archive").count() == len(everything)


def test_reports_and_records_of_a_window(spark, tmp_path):
    _land(spark, f"{tmp_path}/feed", [_post(1, 0, "#a #b tide"), _post(2, 1, "#a"), _post(3, 1.5, "#c #a tide", "bob"), _post(4, 40, "x")])
    service = _run(spark, tmp_path)
    lines = {(r.output, r.line_no): r.line for r in service.delivered("report_lines").where(f"window_end = {START + 2}").collect()}
    assert [lines["volume", n] for n in range(4)] == [
        "Top Volume Hashtags in past 30 seconds (3 total):", "#a (3 tweets)", "#b (1 tweets)", "#c (1 tweets)"
    ]
    assert [lines["users", n] for n in range(2)] == [
        "Tags with the most authors over the last 30 seconds, counted every 2 seconds:", "#a (2 authors)"
    ]
    assert lines["activeness", 1] == "#a (5 tags in its posts)"
    assert lines["topic", 0] == "Popular Hash Votes in last 1 seconds (2 total):"
    records = service.delivered("topic")
    assert [(r.topic, r.key, r.value) for r in records.where(f"window_end = {START + 2}").orderBy("rank").collect()] == [
        ("Hashtag", None, "#a"), ("Hashtag", None, "#c")
    ]
    _run(spark, tmp_path, ended=True)
    (rate,) = service.delivered("report_lines").where("output = 'rate'").collect()
    assert (rate.window_end, rate.line) == (START + 600, "0 posts a minute received")


def test_nothing_landed_delivers_nothing(spark, tmp_path):
    _land(spark, f"{tmp_path}/feed", [])
    assert _run(spark, tmp_path, ended=True).delivered() is None


def test_a_window_goes_to_one_partition_of_the_topic(spark):
    board = spark.range(999).selectExpr("id div 3 AS window_end", "CAST(id % 3 AS INT) AS rank", "string(id div 3) AS tag")
    sent = topic.for_kafka(topic.topic_records(board), 5)
    assert sent.columns == ["topic", "key", "value", "partition"]
    # The value stands for the window here, so three equal rows are one window.
    assert sent.distinct().count() == 333
    assert {row.partition for row in sent.collect()} == set(range(5))
