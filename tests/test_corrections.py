import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tagpulse.sources import schemas
from tagpulse.streaming import runner
from tagpulse.streaming.corrections import CorrectedBoards
from tagpulse.streaming.delivery import Ledger

START = 1_709_510_400


def _at(second):
    return dt.datetime.fromtimestamp(START + second, dt.timezone.utc)


def _boards(posts, wait, k):
    """Published and final boards counted post by post: {(window_end, tag): (rank, score)} each."""
    counts = defaultdict(Counter), defaultdict(Counter)
    for created, received, text in posts:
        for tag in [piece for piece in (text or "").split(" ") if piece.startswith("#")] if created is not None else []:
            pane = int(created // 2 + 1) * 2
            for end in range(pane, pane + 30, 2):
                counts[1][end][tag] += 1
                counts[0][end][tag] += received < end + wait
    return [
        {(START + end, tag): (rank, n) for end, board in found.items()
         for rank, (tag, n) in enumerate(sorted((+board).items(), key=lambda x: (-x[1], x[0].encode()))[:k], 1)}
        for found in counts
    ]


@pytest.mark.parametrize("crash", [None, 0, 1])
def test_published_boards_stay_and_late_posts_correct_them(spark, tmp_path, monkeypatch, crash):
    rng = random.Random(3)
    # Made-up posts (created, received, text): most on time, some hours late or from a clock that is ahead.
    posts = []
    for _ in range(500):
        received = rng.choice([rng.uniform(0, 300), rng.uniform(3500, 3700), rng.uniform(7100, 7500)])
        delay = rng.choice([0, 0, 1, 9, 25, 41, 3600, 7000, -45])
        text = rng.choice([None, "", "#a", "#a #b", "#b #c", "#d", "#ü #a", "calm"])
        posts.append((rng.choice([None] + [int(received) - delay] * 30), int(received * 1000) / 1000, text))
    posts.sort(key=lambda post: post[1])

    def run(ended=False):
        boards = CorrectedBoards(spark, f"{tmp_path}/job", wait=10, k=3)
        boards.run(runner.read_stream(spark, f"{tmp_path}/feed", schemas.FEED, max_files=1), ended)
        return boards

    published = {}
    for first, until in ((0, 400), (400, 3600), (3600, 9999)):
        rows = [
            (i, None if c is None else _at(c), _at(r), text, None, "en", "web", None)
            for i, (c, r, text) in enumerate(posts) if first <= r < until
        ]
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        if crash is not None:
            # The run ends before the boards, or the corrections, are entered as done.
            with monkeypatch.context() as m:
                enter = Ledger.enter
                m.setattr(Ledger, "enter", lambda self, e: 1 / 0 if self.root.endswith(("published", "corrected")[crash]) else enter(self, e))
                with pytest.raises(ZeroDivisionError):
                    run()
        boards = run(ended=until == 9999)
        now = {(r.window_end, r.tag): (r.rank, r.score) for r in boards.boards().collect()}
        assert boards.boards().count() == len(now) and published.items() <= now.items()
        published = now
        want, final = _boards([post for post in posts if post[1] < until], 10, 3)
        due = max(key[0] for key in final) if until == 9999 else START + int(max(r for _, r, _ in posts if r < until)) - 10
        assert now == {key: place for key, place in want.items() if key[0] <= due}
        changed = {
            (*key, *want.get(key, (None, None)), *final.get(key, (None, None)))
            for key in want.keys() | final.keys() if key[0] <= due and want.get(key) != final.get(key)
        }
        found = [tuple(row) for row in boards.corrections().collect()]
        assert len(found) == len(changed) and set(found) == changed
    assert found


def test_a_feed_without_posts_has_no_boards(spark, tmp_path):
    spark.createDataFrame([], schemas.FEED).coalesce(1).write.parquet(f"{tmp_path}/feed")
    boards = CorrectedBoards(spark, f"{tmp_path}/job")
    boards.run(runner.read_stream(spark, f"{tmp_path}/feed", schemas.FEED), ended=True)
    assert boards.boards() is None and boards.corrections().count() == 0
