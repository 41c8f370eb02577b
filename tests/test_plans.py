"""Plan checks: the optimizer keeps the work in the JVM, cuts top-k early
and prunes columns and rows at the scan."""

import pytest

from tagpulse.plans import archive_queries, feed_scores, feed_trends
from tests.conftest import tables_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    feed_scores.window_top_k, feed_scores.tag_exact_users_30s, feed_scores.unique_user_leaderboard,
    feed_trends.tag_cooccurrence_pairs, feed_trends.tag_neighbour_volume, feed_trends.keyword_filter,
    archive_queries.replay_trending, feed_trends.late_post_audit,
])
def test_no_python_evaluation(spark, query):
    text = plan(query(spark, tables_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_is_cut_before_the_shuffle(spark):
    text = plan(feed_scores.window_top_k(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scores_read_only_the_columns_they_need(spark):
    qe = feed_scores.tag_volume_30s(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<created_at:timestamp,text:string>" in qe


def test_pane_aggregates_are_combined_map_side(spark):
    text = plan(feed_scores.tag_volume_30s(spark, tables_dir("sf0.01")))
    assert "partial_count" in text


def test_archive_batches_pushed_to_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(archive_queries.archive_scan(spark, tables_dir("sf0.01"), start=1709467200, end=1709474400))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(batch_dir,cap-)" in text
    assert "GreaterThanOrEqual(batch_time" in text and "LessThan(batch_time" in text
