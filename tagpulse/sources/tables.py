"""Batch readers for the Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources import schemas

SCHEMAS = {
    "feed_posts": schemas.FEED,
    "archived_posts": schemas.ARCHIVED,
    "landed_lines": schemas.LANDED_LINE,
    "keyword_lists": schemas.KEYWORD_LIST,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def read_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archived_posts")


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def read_keyword_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyword_lists")
