import pytest
from pyspark.sql import functions as F

from tagpulse.operators import trends
from tagpulse.plans import feed_scores, feed_trends, reference
from tests.conftest import compare_with_sql, duck_for, tables_dir

EXACT = [
    "tag_velocity", "trending_risers", "tag_cooccurrence_pairs", "tag_first_degree",
    "tag_neighbour_volume", "keyword_filter", "keyword_yield", "multi_keyword_top_tags", "topic_publish",
    "leaderboard_report", "arrival_clock_top_tags", "batch_counts", "ingest_rate", "late_post_audit",
    "trending_episodes",
]


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if ra < rb:
                parent[rb] = ra
            else:
                parent[ra] = rb
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        smallest = min(m.encode("utf-8") for m in members).decode("utf-8")
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    folder = tables_dir(scale)
    got = {r.tag: (r.component, r.size) for r in feed_trends.tag_cooccurrence_components(spark, folder).collect()}
    con = duck_for(folder)
    posts = con.execute(
        "SELECT list_distinct(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) FROM feed_posts"
    ).fetchall()
    nodes, edges = set(), []
    for (tags,) in posts:
        tags = tags or []
        nodes.update(tags)
        edges.extend((tags[0], t) for t in tags[1:])
    want = _union_find_components(edges, nodes)
    assert len(got) > 0
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    folder = tables_dir(scale)
    got = {(r.window_end, r.tag): r.est_count for r in feed_trends.approx_heavy_hitter_tags(spark, folder).collect()}
    con = duck_for(folder)
    exact = con.execute(
        """WITH occ AS (SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s,
                 unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
               FROM feed_posts WHERE created_at IS NOT NULL),
             c AS (SELECT (s // 600) * 600 + 600 AS e, tag, count(*) AS n FROM occ GROUP BY 1, 2)
           SELECT e, tag, n, sum(n) OVER (PARTITION BY e) FROM c"""
    ).fetchall()
    assert got
    counts = {(e, t): (n, total) for e, t, n, total in exact}
    for (e, t), (n, total) in counts.items():
        if n >= 0.01 * total:
            assert (e, t) in got, (e, t, n, total)
        if (e, t) in got:
            assert n >= 0.005 * total
            assert abs(got[(e, t)] - n) <= 0.005 * total


def _check_estimates(pairs):
    big = [(est, x) for est, x in pairs if x >= 100]
    for est, x in pairs:
        assert abs(est - x) <= max(2, 0.15 * x), (est, x)
    if big:
        assert sum(abs(e - x) / x for e, x in big) / len(big) <= 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_users_within_bounds(spark, scale):
    folder = tables_dir(scale)
    est = feed_scores.tag_approx_users_30s(spark, folder)
    exact = feed_scores.tag_exact_users_30s(spark, folder)
    joined = est.join(exact, ["window_end", "tag"], "full_outer")
    assert joined.where(F.col("users_est").isNull() | F.col("score").isNull()).count() == 0
    _check_estimates([(r.users_est, r.score) for r in joined.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_totals_within_bounds(spark, scale):
    folder = tables_dir(scale)
    est = feed_scores.approx_window_tag_totals(spark, folder)
    exact = feed_scores.window_tag_totals(spark, folder)
    joined = est.join(exact, "window_end", "full_outer")
    assert joined.where(F.col("total_est").isNull() | F.col("total").isNull()).count() == 0
    _check_estimates([(r.total_est, r.total) for r in joined.collect()])


def test_velocity_of_scores_equals_velocity_from_panes(spark):
    from tagpulse.operators import extract, trends, windows

    folder = tables_dir("odd")
    occ = extract.occurrences(feed_scores._posts(spark, folder), ["created_at"])
    general = trends.velocity(windows.sliding_count(occ, "tag", 30, 2), 2)
    direct = trends.sliding_velocity(windows.pane_counts(occ, "tag", 2), 30, 2)
    assert general.count() == direct.count() > 0
    assert general.exceptAll(direct).count() == 0


def test_first_degree_from_links_equals_from_pair_counts(spark):
    from tagpulse.operators import cooccurrence

    folder = tables_dir("odd")
    posts = feed_scores._posts(spark, folder)
    a = cooccurrence.sliding_first_degree(posts, 30, 2)
    b = cooccurrence.first_degree(cooccurrence.sliding_pair_counts(posts, 30, 2))
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_threads_match_union_find(spark, scale):
    folder = tables_dir(scale)
    rows = duck_for(folder).execute(
        'SELECT id, in_reply_to_status_id, "user".screen_name, epoch_us(created_at) FROM feed_posts'
    ).fetchall()
    links = [(a, b) for a, b, _, _ in rows if b is not None]
    parent = {node: node for link in links for node in link}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    want = {}
    for post, _, author, at in rows:
        if post in parent:
            posts, authors, times = want.setdefault(find(post), (set(), set(), set()))
            posts.add(post)
            authors.update({author} - {None})
            times.update({at} - {None})
    want = {t: (len(p), len(a), min(s, default=None), max(s, default=None)) for t, (p, a, s) in want.items()}
    found = feed_trends.reply_threads(spark, folder).withColumns({c: F.unix_micros(c) for c in ("first_at", "last_at")})
    assert {r.thread_id: tuple(r)[1:] for r in found.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_breakouts_match_reference_sql(spark, scale):
    folder = tables_dir(scale)
    # Logarithms may differ in their last digits.
    found = feed_trends.breakout_tags(spark, folder).withColumn("score", F.round("score", 6))
    compare_with_sql(found, reference.sql("breakout_tags"), folder)


def test_breakouts_are_ranked_by_surprise_and_not_by_use(spark):
    now = spark.createDataFrame([(600, "#daily", 50), (600, "#new", 20), (600, "#rare", 1)], "window_end BIGINT, tag STRING, score BIGINT")
    earlier = spark.createDataFrame([("#daily", 900), ("#rare", 90), ("#gone", 10)], "tag STRING, score BIGINT")
    found = {row.tag: row for row in trends.breakouts(now, earlier).collect()}
    assert set(found) == {"#new"} and (found["#new"].occurrences, found["#new"].baseline) == (20, 0)
    assert trends.breakouts(now, earlier.limit(0)).count() == 0
