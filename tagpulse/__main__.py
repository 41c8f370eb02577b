"""Command line: run one query over a folder of tables and save its result.

    python -m tagpulse list
    python -m tagpulse run window_top_k --tables /data/posts --out /data/out/top [--format parquet]

The session comes from the usual ``spark-submit`` / ``pyspark`` settings;
``spark.checkpoint.dir`` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from tagpulse.plans import archive_queries, feed_scores, feed_trends, history_queries, landed_queries
from tagpulse.session import build_session
from tagpulse.streaming import jobs


def catalog() -> dict:
    """Every runnable query by name."""
    found = {}
    for module in (feed_scores, feed_trends, archive_queries, history_queries, landed_queries, jobs):
        for name in getattr(module, "QUERIES", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding feed_posts.parquet and the other tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"],
                     help="what to do when --out exists (default: fail)")
    args = parser.parse_args(argv)
    queries = catalog()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query}")
    spark = build_session(f"tagpulse-{args.query}")
    queries[args.query](spark, args.tables).write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
