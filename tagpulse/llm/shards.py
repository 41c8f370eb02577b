"""Dealing linked documents into shards of equal size by balanced label propagation.

Documents are linked if they share a hub, such as the digest of a text that
several have.  Every linked document starts in a shard picked by its hash.
In each round it wishes to move to the shard with most of its neighbours, and
quotas say how many may enter each shard: as many as there is room for once
those that leave in the same round are gone, so full shards swap documents.
Documents without links then fill the shards up, so that row counts differ by
one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm import tables

#: Propagation ends when a round brings less than this share of the linked documents to their neighbours.
LEAST_GAIN = 0.001

#: How full a shard may get during propagation; what is above its share leaves it afterwards, in whole groups.
FULLEST = 1.25

#: Groups of up to so many documents are numbered one after the other, which keeps them together when they leave a shard.
TOGETHER = 1000


def _share(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def entry_quotas(wishes: np.ndarray, held: np.ndarray, capacity: int) -> np.ndarray:
    """The share of those who wish to enter each shard that may do so.

    ``wishes[a, b]`` rows of shard ``a`` wish to go to ``b``.  The quotas are
    lowered until no shard exceeds ``capacity``, counting those who leave it.
    """
    quotas, entering = np.ones(len(held)), np.maximum(wishes.sum(axis=0), 1)
    for _ in range(1000):
        room = capacity - held + wishes @ quotas
        lower = np.minimum(quotas, np.clip(room / entering, 0, 1))
        if np.abs(lower - quotas).max() < 1e-6:
            break
        quotas = lower
    return quotas


def propagate(linked: DataFrame, n_shards: int, capacity: int) -> DataFrame:
    """``linked`` (row, hub, ...) with a ``shard`` near those of its hub, about ``capacity`` rows at most in each.

    A hub's neighbours are counted by shard, never listed, so a hub with a
    third of all rows costs no more than its counts.  When rounds bring nearly
    nothing any more, shards that most have to wait for are closed, and those
    rows turn to the next best; it ends when there is none left to close.
    """
    now = linked.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")).checkpoint()
    entries = list(range(n_shards))
    turn, apart_before = 0, None
    while entries:
        counts = now.groupBy("hub").agg(*(F.count_if(F.col("shard") == shard).alias(f"_{shard}") for shard in range(n_shards)))
        choices = [
            F.struct(F.col(f"_{shard}").alias("near"), F.xxhash64("hub", F.lit(shard)).alias("tie"), F.lit(shard).alias("to"))
            for shard in entries
        ]
        near = F.array(*(f"_{shard}" for shard in range(n_shards)))
        best = counts.select("hub", near.alias("near"), F.array_max(F.array(*choices)).alias("best"))
        own = F.struct(F.get("near", F.col("shard")), F.xxhash64("hub", "shard"))
        wish = F.when(F.struct("best.near", "best.tie") > own, F.col("best.to"))
        wishing = now.join(best, "hub").select(now["*"], wish.alias("wish")).checkpoint()
        now = wishing.drop("wish")

        wishes, held = np.zeros((n_shards, n_shards)), np.zeros(n_shards)
        for row in wishing.groupBy("shard", "wish").count().collect():
            held[row.shard] += row["count"]
            if row.wish is not None:
                wishes[row.shard, row.wish] = row["count"]
        apart = wishes.sum()
        if not apart:
            break
        quotas = entry_quotas(wishes, held, capacity)
        if apart_before is not None and apart_before - apart < LEAST_GAIN * held.sum():
            left = [shard for shard in entries if quotas[shard] >= 0.5]
            if left == entries:
                break
            entries, apart_before = left, None
            continue
        enters = _share(F.col("row"), F.lit(turn)) < F.get(F.array(*map(F.lit, quotas.tolist())), F.col("wish"))
        now = wishing.withColumn("shard", F.when(enters, F.col("wish")).otherwise(F.col("shard"))).drop("wish")
        turn, apart_before = turn + 1, apart
    return now


def _numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 within each ``group``; rows with an equal ``beside`` follow one another.

    They are counted in parts, so that no task has a whole group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod("beside", F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group and part, whatever the number of rows.
    sizes = dealt.groupBy(group, "_part").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("beside", "row")) - 1
    placed = dealt.withColumn("_inside", inside).join(F.broadcast(sizes.drop("count")), [group, "_part"])
    return placed.withColumn("number", F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside")


def deal_into_shards(docs: DataFrame, hub: Column, n_shards: int) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot``, gapless from 0 within each shard.

    Rows with an equal non-null ``hub`` are linked.  Row counts of shards
    differ by one at most.  Every row is dealt on its own, those that repeat
    an id too.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    rows = docs.select(F.struct("*").alias("doc"), hub.alias("hub"), F.monotonically_increasing_id().alias("row")).checkpoint()
    shared = rows.where(F.col("hub").isNotNull()).groupBy("hub").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    total = rows.count()
    target = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    beside = F.when(F.col("size") <= TOGETHER, F.xxhash64("hub")).otherwise(F.xxhash64("row"))
    grouped = rows.join(shared, "hub").select(*rows.columns, beside.alias("beside"))
    linked = propagate(grouped, n_shards, int(FULLEST * total / n_shards) + 1)
    single = rows.join(shared, "hub", "left_anti").withColumns({"beside": F.xxhash64("row"), "shard": F.lit(n_shards)})
    numbered = _numbered(linked.unionByName(single), "shard").checkpoint()

    # Linked rows above a shard's target join the rows without links, and all of them fill the room that is left.
    held = dict(numbered.groupBy("shard").count().collect())
    free = held.get(n_shards, 0)
    stays, overflow, first, room_before = [], [], [], 0
    for shard in range(n_shards):
        stays.append(min(held.get(shard, 0), target[shard]))
        overflow.append(free - stays[shard])
        free += held.get(shard, 0) - stays[shard]
        first.append(room_before)
        room_before += target[shard] - stays[shard]

    def of(values: list[int], shard: Column) -> Column:
        return F.get(F.array(*(F.lit(value).cast("bigint") for value in values)), shard)

    stay = (F.col("shard") < n_shards) & (F.col("number") < of(stays, F.col("shard")))
    queue = F.when(F.col("shard") == n_shards, F.col("number")).otherwise(F.col("number") + of(overflow, F.col("shard")))
    queued = numbered.withColumn("_queue", F.when(~stay, queue))
    to = F.lit(0)
    for shard in range(1, n_shards):
        to = F.when(F.col("_queue") >= first[shard], shard).otherwise(to) if target[shard] > stays[shard] else to
    placed = queued.withColumn("_to", F.when(stay, F.col("shard")).otherwise(to).cast("int"))
    slot = F.when(stay, F.col("number")).otherwise(F.col("_queue") - of(first, F.col("_to")) + of(stays, F.col("_to")))
    own = [F.col("doc").getField(name).alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return placed.select(*own, F.col("_to").alias("shard"), slot.cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents into eight shards of equal row counts that keep equal texts together."""
    text = F.col("text").cast("binary")
    digests = tables.read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.unhex(F.md5(F.coalesce(text, F.lit(b"")))).alias("digest"),
    )
    dealt = deal_into_shards(digests, F.col("digest"), n_shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
