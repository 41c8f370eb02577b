"""Trends over everything that was captured, whatever way it came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import extract, history, landed, ranking, windows
from tagpulse.plans.feed_scores import SIZE, SLIDE, TOP
from tagpulse.session import new_run_dir
from tagpulse.sources.archive import select_batches
from tagpulse.sources.tables import read_archived, read_feed, read_landed_lines


def merged_history_trends(spark: SparkSession, tables_dir: str, prefix: str = "cap", k: int = TOP) -> DataFrame:
    """Trend boards over the live feed, the landed files and the earlier capture, each post counted once.

    The merged posts go to the table ``history`` in this run's folder.  The
    landed lines are parsed once and stored with their verdict: the folder
    ``rejected=true`` of ``landed`` is the quarantine, with reasons and lines.
    """
    out = new_run_dir(spark, "merged_history")
    rejected = F.col("reason").isNotNull()
    checked = landed.check_lines(read_landed_lines(spark, tables_dir))
    checked = checked.withColumns({"rejected": rejected, "line": F.when(rejected, F.col("line"))})
    checked.write.partitionBy("rejected").parquet(f"{out}/landed")
    valid = spark.read.schema(checked.schema).parquet(f"{out}/landed").where("NOT rejected")

    earlier = select_batches(read_archived(spark, tables_dir), prefix)
    columns = [*history.IDENTITY, "screen_name"]
    sources = [extract.flatten_posts(read_feed(spark, tables_dir)), extract.flatten_posts(earlier), valid]
    posts = sources[0].select(columns)
    for source in sources[1:]:
        posts = posts.unionByName(source.select(columns))
    history.add_posts(spark, posts, f"{out}/history")

    occ = extract.occurrences(history.read_history(spark, f"{out}/history"), ["created_at"])
    board = ranking.top_k_with_totals(windows.sliding_count(occ, "tag", SIZE, SLIDE), k)
    return board.select("window_end", "rank", "tag", "score", "total")


# Queries of this module that run over a folder of tables.
QUERIES = ("merged_history_trends",)
