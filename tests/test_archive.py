import os

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import consolidate
from tagpulse.plans import archive_queries, reference
from tagpulse.sources import archive, parts
from tagpulse.streaming import runner
from tests.conftest import compare_with_sql, tables_dir

EXACT = [
    "archive_scan", "tag_volume_10min", "archive_backfill_top_tags", "all_time_top_tags",
    "archive_preview", "archive_start", "posts_by_instant", "replay_ticks", "replay_trending",
    "replay_tag_volume_60_ticks", "replay_top_authors_60_ticks", "archive_consolidate", "archive_write",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    df = getattr(archive_queries, name)(spark, folder)
    compare_with_sql(df, reference.sql(name), folder)


def test_prefix_excludes_other_runs(spark):
    folder = tables_dir("sf0.01")
    dirs = {r.batch_dir.split("-")[0] for r in archive_queries.archive_scan(spark, folder).select("batch_dir").distinct().collect()}
    assert dirs == {"cap"}


def test_scan_range_is_half_open(spark):
    folder = tables_dir("sf0.01")
    times = sorted({r.t for r in archive_queries.archive_scan(spark, folder).select(F.unix_seconds("batch_time").alias("t")).distinct().collect()})
    lo, hi = times[1], times[3]
    got = {r.t for r in archive_queries.archive_scan(spark, folder, start=lo, end=hi)
           .select(F.unix_seconds("batch_time").alias("t")).distinct().collect()}
    assert got == {times[1], times[2]}


def test_backfill_range_selects_batches_received_in_range(spark):
    folder = tables_dir("sf0.01")
    times = sorted({r.t for r in archive_queries.archive_scan(spark, folder).select(F.unix_seconds("batch_time").alias("t")).distinct().collect()})
    start, end = times[2] - 600, times[4] - 600
    # batches ending at times[2] and times[3] hold rows received in [start, end)
    full = archive_queries.archive_backfill_top_tags(spark, folder, start=start, end=end)
    manual = archive_queries.archive_backfill_top_tags(spark, folder, start=times[2] - 1, end=times[3])
    assert full.count() > 0
    assert full.exceptAll(manual).count() == 0 and manual.exceptAll(full).count() == 0


def test_scan_pushes_prefix_into_parquet(spark):
    folder = tables_dir("sf0.01")
    plan = archive_queries.archive_scan(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(batch_dir,cap-)" in plan


def test_consolidate_upsert_is_idempotent(spark, tmp_path):
    folder = tables_dir("odd")
    rows = archive.select_batches(archive_queries.read_archived(spark, folder))
    table = str(tmp_path / "consolidated")
    consolidate.upsert_earliest(spark, rows, table)
    once = consolidate.read_consolidated(spark, table)
    consolidate.upsert_earliest(spark, rows, table)
    twice = consolidate.read_consolidated(spark, table)
    assert once.count() == twice.count() > 0
    assert once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("crash", [False, True])
def test_later_batches_rewrite_only_the_ids_they_touch(spark, tmp_path, crash):
    rows = archive.select_batches(archive_queries.read_archived(spark, tables_dir("odd")))
    table, times = str(tmp_path / "table"), sorted(row[0] for row in rows.select("batch_time").distinct().collect())
    consolidate.upsert_earliest(spark, rows.where(F.col("batch_time") != times[-20]), table)
    before = parts.current_parts(spark, table)
    late = rows.where(F.col("batch_time") == times[-20])
    if crash:
        consolidate.upsert_earliest(spark, late, table)
        os.remove(f"{table}/manifests/1/_SUCCESS")
        assert parts.current_parts(spark, table) == before
    touched = consolidate.upsert_earliest(spark, late, table)
    after = parts.current_parts(spark, table)
    assert 0 < len(touched) < len(before) and {n for n in after if before.get(n) != after[n]} == set(touched)
    found, best = consolidate.read_consolidated(spark, table), consolidate.earliest_copy(rows)
    assert found.count() == best.count()
    assert found.exceptAll(best).count() == 0


def test_feed_archive_rewrite_adds_no_copies(spark, tmp_path):
    folder = tables_dir("sf0.001")
    feed = archive_queries.read_feed(spark, folder)
    path = str(tmp_path / "archive")
    archive.write_feed_archive(feed, path)
    archive.write_feed_archive(feed, path)
    back = archive.read_feed_archive(spark, path)
    assert back.count() == feed.count()
    wrong = back.where(F.col("bucket") != F.floor(F.unix_seconds("received_at") / 600) * 600).count()
    assert wrong == 0


def test_a_rewritten_bucket_takes_the_place_of_the_old_one(spark, tmp_path):
    path = str(tmp_path / "archive")
    feed = archive_queries.read_feed(spark, tables_dir("sf0.001"))
    assert archive.read_feed_archive(spark, path).count() == 0
    archive.write_feed_archive(feed, path)
    stored = set((tmp_path / "archive").rglob("*.parquet"))
    buckets = sorted(row.bucket for row in archive.read_feed_archive(spark, path).select("bucket").distinct().collect())
    one = archive.read_feed_archive(spark, path, buckets[1], buckets[2]).drop("bucket").limit(1)
    archive.write_feed_archive(one, path)
    counts = {row.bucket: row["count"] for row in archive.read_feed_archive(spark, path).groupBy("bucket").count().collect()}
    assert sorted(counts) == buckets and counts[buckets[1]] == 1
    assert archive.read_feed_archive(spark, path, buckets[2]).count() == sum(counts[b] for b in buckets[2:])
    # What was stored before is still there.
    assert stored <= set((tmp_path / "archive").rglob("*.parquet"))


def test_a_hot_bucket_is_written_by_several_tasks(spark, tmp_path):
    # Made-up rows: nearly all of them arrive within ten minutes.
    rows = spark.range(200_000).selectExpr(
        "id", "timestamp_seconds(if(id % 100 = 0, id, 5)) AS created_at", "created_at AS received_at", "sha2(string(id), 512) AS text",
        "named_struct('id', id, 'screen_name', 'ann', 'followers_count', id) AS user", "'en' AS lang", "'web' AS source",
        "id AS in_reply_to_status_id",
    )
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}
    with runner.session_conf(spark, settings):
        archive.write_feed_archive(rows, str(tmp_path / "archive"))
    assert len(list((tmp_path / "archive").glob("runs/*/bucket=0/*.parquet"))) > 3
    assert archive.read_feed_archive(spark, str(tmp_path / "archive")).count() == 200_000
