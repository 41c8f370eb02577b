"""Reference SQL that states what some queries return.

Each ``sql/<name>.sql`` file, kept beside the code of its query (batch
plans here, streaming jobs in ``tagpulse/streaming/sql``), is DuckDB SQL over
views named after the tables (``feed_posts``, ``archived_posts``,
``landed_lines``, ``keyword_lists``).  The tests run it next to the Spark
query and compare the two results.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent
SQL_DIRS = [PACKAGE / "plans" / "sql", PACKAGE / "streaming" / "sql"]


def names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def sql(name: str) -> str:
    for d in SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL named {name}")
