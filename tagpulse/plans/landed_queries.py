"""Batch views of landed JSON lines: the quarantine of invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import landed
from tagpulse.sources.tables import read_landed_lines


def landed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are not valid posts, with the first reason that applies."""
    return landed.rejected_lines(landed.check_lines(read_landed_lines(spark, tables_dir)))


def landed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed lines flattened into posts (the batch form of the streaming ingest)."""
    return landed.valid_posts(landed.check_lines(read_landed_lines(spark, tables_dir)))


# Queries of this module that run over a folder of tables.
QUERIES = (
    "landed_line_quarantine",
    "landed_posts",
)
