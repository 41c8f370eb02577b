"""The window scores against a plain Python loop over seeded random posts."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tagpulse.operators import extract, lateness, scans, ticks, trends, windows
from tagpulse.sources import schemas

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
E0 = int(T0.timestamp())


def random_posts(seed, n=400):
    # Made-up posts with repeated, case-varied and punctuated tags, bare '#',
    # tabs, null texts, null authors and null times.
    rng = random.Random(seed)
    words = ["#a", "#A", "#a!", "#b", "#", "x#c", "＃d", "#e", "#f", "word", "", "#g\t#h"]
    rows = []
    for i in range(n):
        second = rng.randrange(0, 120) if rng.random() > 0.03 else None
        text = None if rng.random() < 0.03 else " ".join(rng.choice(words) for _ in range(rng.randrange(0, 7)))
        user = None if rng.random() < 0.05 else rng.choice(["u1", "u2", "U1", "u3", "u4"])
        created = T0 + dt.timedelta(seconds=second) if second is not None else None
        received = T0 + dt.timedelta(seconds=rng.randrange(0, 150), milliseconds=rng.randrange(0, 1000))
        rows.append((i, created, received, text, (i, user, 0), "en", "web", None))
    return rows


def tags_of(text):
    if text is None:
        return []
    return [t for t in text.split(" ") if t.startswith("#")]


def model(rows, size, slide):
    volume, users_pane, weight, exact = defaultdict(int), defaultdict(set), defaultdict(int), defaultdict(set)
    for _, created, _, text, user, *_ in rows:
        if created is None:
            continue
        s = int(created.timestamp())
        p = (s // slide) * slide + slide
        tags = tags_of(text)
        for t in tags:
            if user[1] is not None:
                users_pane[(p, t)].add(user[1])
            for e in range(p, p + size, slide):
                volume[(e, t)] += 1
                weight[(e, t)] += len(tags)
                exact.setdefault((e, t), set())
                if user[1] is not None:
                    exact[(e, t)].add(user[1])
            users_pane.setdefault((p, t), set())
    users = defaultdict(int)
    for (p, t), us in users_pane.items():
        for e in range(p, p + size, slide):
            users[(e, t)] += len(us)
    return volume, users, weight, {k: len(v) for k, v in exact.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("size,slide", [(30, 2), (10, 1), (6, 6)])
def test_window_scores_equal_model(spark, seed, size, slide):
    rows = random_posts(seed)
    posts = extract.flatten_posts(spark.createDataFrame(rows, schemas.FEED))
    occ = extract.occurrences(posts, ["created_at", "screen_name"], with_weight=True)
    volume, users, weight, exact = model(rows, size, slide)
    got = {(r.window_end, r.tag): r for r in windows.sliding_author_metrics(occ, size, slide).collect()}
    assert set(got) == set(volume)
    for k, r in got.items():
        assert (r.volume, r.users, r.activeness) == (volume[k], users[k], weight[k]), k
    got_exact = {(r.window_end, r.tag): r.score for r in windows.sliding_exact_users(occ, size, slide).collect()}
    assert got_exact == exact
    vel = {(r.window_end, r.tag): r.velocity for r in
           trends.sliding_velocity(windows.pane_counts(occ, "tag", slide), size, slide).collect()}
    want_vel = {}
    for (e, t), v in volume.items():
        want_vel[(e, t)] = want_vel.get((e, t), 0) + v
        want_vel[(e + slide, t)] = want_vel.get((e + slide, t), 0) - v
    assert vel == want_vel


@pytest.mark.parametrize("seed, span", [(4, scans.SPAN), (5, 4)])
def test_ticks_and_lateness_equal_model(spark, monkeypatch, seed, span):
    monkeypatch.setattr(scans, "SPAN", span)
    rows = random_posts(seed)
    df = spark.createDataFrame(rows, schemas.FEED)
    instants = sorted({r[1] for r in rows if r[1] is not None})
    want = {r[0]: instants.index(r[1]) for r in rows if r[1] is not None}
    got = {r.id: r.tick for r in ticks.with_ticks(df, bucket_seconds=7).collect()}
    assert got == want
    late = {(r.post_id, r.behind_s) for r in lateness.late_rows(df, 20).collect()}
    want_late = set()
    for i, created, received, *_ in rows:
        earlier = [c for _, c, rcv, *_ in rows if rcv < received and c is not None]
        if created is None or not earlier:
            continue
        mark = max(earlier)
        if created < mark - dt.timedelta(seconds=20):
            want_late.add((i, int((mark - created).total_seconds())))
    assert late == want_late
