"""Golden values on a ten-post fixture, worked out by hand from the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import (
    batches, cooccurrence, extract, ranking, ticks, trends, windows,
)
from tagpulse.sources import schemas

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
E0 = int(T0.timestamp())

# Made-up posts for the test: (id, second, author, text).
POSTS = [
    (1, 0, "ann", "#a #b hello"),
    (2, 1, "ann", "#a #a #c"),
    (3, 1, "bob", "Launch day #a"),
    (4, 2, "ann", "#a  #B"),
    (5, 3, "cy", "#b, x#d #"),
    (6, 3, "bob", "no tags launchpad"),
    (7, 29, "cy", "#c\n#a"),
    (8, 30, "bob", "#launch #b"),
    (9, 95, "ann", "#a"),
    (10, 95, "cy", ""),
]


def raw_rows(posts=POSTS):
    return [
        (i, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), text, (i, user, 1), "en", "web", None)
        for i, s, user, text in posts
    ]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(raw_rows(), schemas.FEED)


@pytest.fixture(scope="module")
def posts(raw):
    return extract.flatten_posts(raw)


def test_tag_arrays(posts):
    got = {r.post_id: r.tags for r in extract.tag_arrays(posts).collect()}
    assert got[1] == ["#a", "#b"]
    assert got[2] == ["#a", "#a", "#c"]
    assert got[4] == ["#a", "#B"]
    assert got[5] == ["#b,", "#"]
    assert got[6] == [] and got[10] == []
    assert got[7] == ["#c\n#a"]


def test_first_window_scores(posts):
    occ = extract.occurrences(posts, ["created_at", "screen_name"], with_weight=True)
    first = E0 + 30
    m = {r.tag: r for r in windows.sliding_author_metrics(occ, 30, 2).where(F.col("window_end") == first).collect()}
    assert {t: r.volume for t, r in m.items()} == {"#a": 5, "#": 1, "#B": 1, "#b": 1, "#b,": 1, "#c": 1, "#c\n#a": 1}
    assert {t: r.users for t, r in m.items()}["#a"] == 3
    assert {t: r.activeness for t, r in m.items()} == {"#a": 11, "#": 2, "#B": 2, "#b": 2, "#b,": 2, "#c": 3, "#c\n#a": 1}
    exact = {r.tag: r.score for r in windows.sliding_exact_users(occ, 30, 2).where(F.col("window_end") == first).collect()}
    assert exact["#a"] == 2
    volume = windows.sliding_count(occ, "tag", 30, 2)
    ranks = {r.tag: r.rank for r in ranking.rank_within(volume, ["window_end"]).where(F.col("window_end") == first).collect()}
    assert ranks == {"#a": 1, "#": 2, "#B": 3, "#b": 4, "#b,": 5, "#c": 6, "#c\n#a": 7}
    totals = {r.window_end: r.total for r in windows.window_totals(volume).collect()}
    assert totals[first] == 7
    assert volume.count() == 151
    assert volume.select("window_end").distinct().count() == 45
    second = {r.tag: r.score for r in volume.where(F.col("window_end") == first + 2).collect()}
    assert second["#a"] == 1 and "#c" not in second and second["#launch"] == 1


def test_first_degree(posts):
    fd = cooccurrence.sliding_first_degree(posts, 30, 2)
    got = {r.tag: r.n for r in fd.where(F.col("window_end") == E0 + 30).collect()}
    assert got == {"#a": 3, "#": 1, "#B": 1, "#b": 1, "#b,": 1, "#c": 1}


def test_neighbour_volume(posts, spark):
    occ = extract.occurrences(posts, ["created_at"])
    volume = windows.sliding_count(occ, "tag", 30, 2)
    nv = cooccurrence.neighbour_volume(posts, volume, 2)
    got = {(r.post_id, r.tag): r.neighbour_volume for r in nv.collect()}
    assert got[(1, "#a")] == 1 and got[(1, "#b")] == 4
    assert got[(3, "#a")] == 0


def test_velocity(posts):
    occ = extract.occurrences(posts, ["created_at"])
    v = trends.sliding_velocity(windows.pane_counts(occ, "tag", 2), 30, 2)
    got = {r.window_end - E0: r.velocity for r in v.where(F.col("tag") == "#a").collect()}
    assert got[2] == 4 and got[4] == 1 and got[32] == -4 and got[34] == -1 and got[96] == 1 and got[126] == -1
    assert all(val == 0 for e, val in got.items() if e not in (2, 4, 32, 34, 96, 126))


def test_replay_ticks_and_window(posts):
    ticked = ticks.with_ticks(posts)
    got = {r.post_id: r.tick for r in ticked.collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: 3, 7: 4, 8: 5, 9: 6, 10: 6}
    occ = extract.occurrences(ticked.withColumn("tick_time", ticks.tick_time("tick")), ["tick_time"])
    scores = windows.sliding_count(occ, "tag", 10, 1, time_col="tick_time")
    at7 = {r.tag: r.score for r in scores.where(F.col("window_end") == 7).collect()}
    assert at7["#a"] == 6 and at7["#b"] == 2


def test_all_time_top(posts):
    occ = extract.occurrences(posts, [])
    counts = occ.groupBy("tag").agg(F.count(F.lit(1)).alias("score"))
    top = [(r.rank, r.tag, r.score) for r in ranking.top_k_overall(counts, 3).orderBy("rank").collect()]
    assert top == [(1, "#a", 6), (2, "#b", 2), (3, "#", 1)]


def test_batch_counts_and_rate(spark, raw):
    counts = batches.batch_counts(raw)
    rate = batches.ingest_rate(counts).collect()
    assert [(r.n, r.per_minute) for r in rate] == [(10, 1)]
    nine = spark.createDataFrame(raw_rows(POSTS[:9]), schemas.FEED)
    assert [r.per_minute for r in batches.ingest_rate(batches.batch_counts(nine)).collect()] == [0]


def test_fill_empty_windows(posts, raw):
    occ = extract.occurrences(posts, ["created_at"])
    volume = windows.sliding_count(occ, "tag", 30, 2)
    filled = {r.window_end - E0: r.total for r in windows.window_totals(volume, fill_empty=2).collect()}
    assert filled[66] == 0 and filled[30] == 7
    assert sorted(filled) == list(range(2, 126, 2))
    counts = batches.batch_counts(raw, fill_empty=True).collect()
    assert [(r.n) for r in counts] == [10]
