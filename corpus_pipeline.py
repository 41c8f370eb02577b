"""From raw documents to packed training sequences.

``STAGES`` lists (name, function); each function takes the session, the rows
that the stage before it kept, and the folder of tables.  Between stages the
rows are written as Parquet and read again, so a failure repeats one stage
at most.  The filters return whole rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.llm import packing, quality, simhash, tables, toxicity
from tagpulse.session import new_run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.clean_documents(docs, tables.read(spark, tables_dir, "labels"))


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("quality rules", reject_poor),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the documents of ``tables_dir`` and returns the packed sequences."""
    docs, folder = tables.read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
