import numpy as np
import pytest

from tagpulse.operators import influence
from tagpulse.plans import feed_trends
from tests.conftest import duck_for, tables_dir


def exact(nodes, links):
    """PageRank from the solution of its linear equations."""
    place = {node: i for i, node in enumerate(nodes)}
    passed = np.zeros((len(nodes), len(nodes)))
    for src, dst in links:
        passed[place[dst], place[src]] = 1
    sums = passed.sum(axis=0)
    passed = np.where(sums > 0, passed / np.maximum(sums, 1), 1 / len(nodes))
    return np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))


@pytest.mark.parametrize("links", [
    [], ["ab"], ["ab", "ba"], ["ab", "bc", "ca", "da"], [f"{x}a" for x in "bcdefgh"] + ["ab"], ["ab", "ac", "bc", "cb", "de", "ef"],
])
def test_influence_solves_the_equations(spark, links):
    nodes = spark.createDataFrame([(node,) for node in "abcdefgh"], "node STRING")
    found = influence.influence(spark.createDataFrame([tuple(link) for link in links], "src STRING, dst STRING"), nodes)
    got = {row.node: row.influence for row in found.collect()}
    assert np.allclose([got[node] for node in "abcdefgh"], exact("abcdefgh", links), rtol=5e-5)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_author_influence_matches_brute_force(spark, scale):
    folder = tables_dir(scale)
    rows = duck_for(folder).execute('SELECT id, in_reply_to_status_id, "user".screen_name FROM feed_posts').fetchall()
    by_post = {}
    for post, _, author in rows:
        by_post.setdefault(post, set()).add(author)
    links = {(a, b) for _, parent, a in rows for b in by_post.get(parent, ()) if parent is not None and a and b and a != b}
    nodes = sorted({author for _, _, author in rows if author is not None})
    found = {row.screen_name: row for row in feed_trends.author_influence(spark, folder).collect()}
    assert sorted(found) == nodes and links
    assert np.allclose([found[node].influence for node in nodes], exact(nodes, links), rtol=5e-5)
    assert all(found[node].repliers == sum(dst == node for _, dst in links) for node in nodes[:200])


def test_no_posts_have_no_authors(spark):
    feed = feed_trends.read_feed(spark, tables_dir("odd"))
    assert influence.author_influence(feed.limit(0)).count() == 0
