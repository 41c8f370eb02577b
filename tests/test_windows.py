"""Scores over long windows against counting every window by itself."""

import datetime as dt
import random

import pytest

from tagpulse.operators import ranking, windows

SCHEMA = "created_at TIMESTAMP, tag STRING, screen_name STRING"


@pytest.mark.parametrize("size, slide, stretch", [(30, 2, 3600), (60, 1, 7), (12, 4, 1), (6, 3, 2)])
def test_scores_equal_counting_every_window(spark, monkeypatch, size, slide, stretch):
    monkeypatch.setattr(windows, "STRETCH_ENDS", stretch)
    rng = random.Random(size)
    start = 1_709_510_400
    rows = [(start + rng.choice([rng.randrange(90), rng.randrange(5000), -rng.randrange(40)]) + rng.choice([0, 0.5]),
             rng.choice(["#a", "#a", "#b", "#"]), rng.choice(["ann", "bob", "cy", None])) for _ in range(250)]
    rows += rows[:20]
    table = spark.createDataFrame(
        [(dt.datetime.fromtimestamp(at, dt.timezone.utc), tag, name) for at, tag, name in rows] + [(None, "#a", "ann")], SCHEMA
    )
    held = {}
    for at, tag, name in rows:
        first = int(at // slide + 1) * slide
        for end in range(first, first + size, slide):
            held.setdefault((end, tag), []).append(name)
    counts = {tuple(row) for row in windows.sliding_count(table, "tag", size, slide).collect()}
    assert counts == {(*key, len(names)) for key, names in held.items()}
    users = {tuple(row) for row in windows.sliding_exact_users(table, size, slide).collect()}
    assert users == {(*key, len(set(names) - {None})) for key, names in held.items()}


def test_largest_value_of_each_window_comes_from_one_pane(spark):
    rng = random.Random(5)
    panes = {(key, 2 * rng.randint(0, 60)): rng.randint(0, 4) for key in "ab" for _ in range(40)}
    rows = spark.createDataFrame([(*at, n) for at, n in panes.items()], "tag STRING, pane BIGINT, n BIGINT")
    found = [
        ((r.tag, end), r.n)
        for r in windows.spans_of_largest(rows, ["tag"], 30, 2, "n").collect() for end in range(r.first, r.last + 1, 2)
    ]
    largest = {}
    for (key, pane), n in panes.items():
        for end in range(pane, pane + 30, 2):
            largest[key, end] = max(n, largest.get((key, end), 0))
    assert sorted(found) == sorted(largest.items())


@pytest.mark.parametrize("stretch, bound", [(3600, 64), (7, 5)])
def test_leaders_of_each_window_are_found_among_few_scores(spark, monkeypatch, stretch, bound):
    monkeypatch.setattr(windows, "STRETCH_ENDS", stretch)
    monkeypatch.setattr(windows, "BOUND_ENDS", bound)
    rng = random.Random(stretch)
    start = 1_709_510_400
    # Three busy authors, many who post once or twice, and a quiet time with fewer authors than places.
    rows = [(start + rng.randrange(300), rng.choice("abc") if n % 2 else f"author {rng.randrange(400)}") for n in range(900)]
    rows += [(start + 2000, "a"), (start + 2001, "b")]
    table = spark.createDataFrame([(dt.datetime.fromtimestamp(at, dt.timezone.utc), name) for at, name in rows], "created_at TIMESTAMP, name STRING")
    every = windows.sliding_count(table, "name", 60, 1)
    leaders = windows.sliding_leaders(table, "name", 60, 1, 3).cache()

    def best(scores):
        return {tuple(row) for row in ranking.rank_within(scores, ["window_end"], key="name", k=3).collect()}

    assert best(leaders) == best(every)
    assert leaders.count() < every.count() / 5
