"""One row per post id from archive batches that may hold copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.parts import current_parts, replace_parts


def earliest_copy(rows: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """For each ``key``, the whole row that is smallest by ``order``, then by its other columns.

    This is a min over a struct of all columns, grouped by the key: a hash
    aggregate with a partial phase, so a key with many copies is reduced
    before the shuffle.  Ties on ``order`` are broken by the remaining
    columns, so the result is deterministic and re-running it on its own
    output changes nothing.
    """
    order = list(order or ["batch_time", "received_at"])
    others = [c for c in rows.columns if c not in order and c != key]
    best = rows.groupBy(key).agg(F.min(F.struct(*order, *others)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + others]).select(*rows.columns)


# An hour of post ids, whose upper bits count milliseconds.
HOUR_OF_IDS = 3_600_000 << 22


def read_consolidated(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a consolidated table."""
    folders = current_parts(spark, table)
    if not folders:
        raise FileNotFoundError(f"nothing was consolidated into {table}")
    return spark.read.parquet(*folders.values())


def upsert_earliest(spark: SparkSession, new_rows: DataFrame, table: str, key: str = "id", width: int = HOUR_OF_IDS) -> list[str]:
    """Merge ``new_rows`` into the consolidated ``table`` by ``key``, earliest copy winning.

    The table is kept by ranges of ``width`` ids.  Only the ranges that the
    new rows fall into are read and written anew (see ``sources.parts``).
    Merging the same rows again gives the same table.  Returns the ranges
    written.
    """
    ids = F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(-1)).cast("bigint")
    touched = [str(row.ids) for row in new_rows.select(ids.alias("ids")).distinct().collect()]
    held = current_parts(spark, table)
    merged, old = new_rows, [held[number] for number in touched if number in held]
    if old:
        merged = merged.unionByName(spark.read.parquet(*old).select(*new_rows.columns))
    return replace_parts(earliest_copy(merged, key).withColumn("ids", ids), table, "ids")
