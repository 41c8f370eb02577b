"""Leaderboard entries as topic records, and their delivery.

A record carries the topic, a null key and the tag alone as its value.
Delivery keeps rank order within a window: all records of one window are
written by one task, sorted by rank, and go to one partition of the topic,
as only records of one partition keep their order.  The writer's format is a parameter: ``kafka`` with the usual
``kafka.bootstrap.servers`` option on a cluster that has the connector, or
any file format for an audit copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOPIC = "Hashtag"


def topic_records(board: DataFrame, topic: str = DEFAULT_TOPIC, key: str = "tag") -> DataFrame:
    """(window_end, rank, topic, key, value) for every ranked entry."""
    return board.select(
        "window_end", "rank", F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"), F.col(key).cast("string").alias("value"),
    )


def ordered_for_delivery(records: DataFrame) -> DataFrame:
    """Records grouped by window into tasks and sorted by rank inside each task."""
    return records.repartition("window_end").sortWithinPartitions("window_end", "rank")


def for_kafka(records: DataFrame, partitions: int) -> DataFrame:
    """(topic, key, value, partition) with one partition for all records of a window."""
    partition = F.pmod(F.xxhash64("window_end"), F.lit(partitions)).cast("int")
    return records.select("topic", "key", "value", partition.alias("partition"))


def publish(records: DataFrame, fmt: str = "kafka", path: str | None = None, options: dict | None = None,
            mode: str = "append", partitions: int = 1) -> None:
    """Deliver records in rank order.

    Kafka receives topic, key and value; ``partitions`` is how many partitions
    of the topic to use, at most as many as it has.
    """
    ordered = ordered_for_delivery(records)
    if fmt == "kafka":
        writer = for_kafka(ordered, partitions).write.format("kafka")
    else:
        writer = ordered.write.format(fmt).mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if path is None:
        writer.save()
    else:
        writer.save(path)
