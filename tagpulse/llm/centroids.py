"""Clusters of vectors around centroids, with the dimensions dealt to tasks.

Vectors are cut into blocks of columns, so a task holds some columns of many
vectors and needs only those columns of the centroids.  In each round the
tasks compute what their columns add to every squared distance, a reduction
by vectors adds the blocks up and takes the nearest centroid, and the labels
go back to the blocks, each of which moves its own slice of the centroids.

All arithmetic is on integers, so the result doesn't depend on the order in
which blocks are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import tables

DIMENSIONS, CLUSTERS, ROUNDS = 64, 40, 5
SCALE = 256
BLOCK_COLUMNS = 32
#: Vectors whose columns are kept together.
ROWS_TOGETHER = 1024

#: Components further from zero count as this far, so that squared distances fit into 64 bits.
FURTHEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, embedding) of the vectors with so many components, all of them finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(
        (F.size("embedding") == dimensions) & finite
    )


def integers(components: np.ndarray) -> np.ndarray:
    return np.floor(np.asarray(components, np.float64) * SCALE).clip(-FURTHEST, FURTHEST).astype(np.int32)


def _packed(vectors: DataFrame, dimensions: int) -> DataFrame:
    """(pack, ids, blocks): the ids of some vectors, and their integers column block by column block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                some = batch.slice(start, ROWS_TOGETHER)
                values = integers(some.column("embedding").flatten()).reshape(-1, dimensions)
                blocks = [values[:, c : c + BLOCK_COLUMNS].tobytes() for c in range(0, dimensions, BLOCK_COLUMNS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some.column("vec_id")], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))],
                    names=["ids", "blocks"],
                )

    packs = vectors.mapInArrow(pack, "ids ARRAY<BIGINT>, blocks ARRAY<BINARY>")
    # The numbers hold only once they are written.
    return packs.select(F.monotonically_increasing_id().alias("pack"), "ids", "blocks").checkpoint()


def partial_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """What some columns add to the squared distance of every vector from every centroid."""
    total = np.zeros((len(values), len(centroids)), np.int64)
    for column, centres in zip(values.T.astype(np.int64), centroids.T):
        gap = column[:, None] - centres
        total += gap * gap
    return total


def moved(centroids: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Centroids at the means of their vectors, rounded down; those without vectors stay."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)


def _nearest(blocks: RDD, slices: list[np.ndarray], parts: int) -> RDD:
    """(pack, (clusters, distances)); of equally near centroids the first one counts."""
    partial = blocks.map(lambda x: (x[0][1], partial_distances(x[1], slices[x[0][0]])))
    return partial.reduceByKey(add, parts).mapValues(lambda d: (d.argmin(axis=1), d.min(axis=1)))


def _moved_slices(blocks: RDD, nearest: RDD, slices: list[np.ndarray], parts: int) -> list[np.ndarray]:
    size = len(slices[0])

    def sums(values: np.ndarray, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = (clusters == np.arange(size)[:, None]).astype(np.int64)
        return own @ values.astype(np.int64), own.sum(axis=1)

    labels = nearest.flatMap(lambda x: [((block, x[0]), x[1][0]) for block in range(len(slices))])
    of_packs = blocks.join(labels.partitionBy(parts), parts).map(lambda x: (x[0][0], sums(*x[1])))
    of_blocks = of_packs.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), parts)
    found = of_blocks.map(lambda x: (x[0], moved(slices[x[0]], *x[1]))).collectAsMap()
    return [found[block] for block in range(len(slices))]


def clustered(vectors: DataFrame, starts: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the centroids after so many rounds.

    ``vectors`` has ids and arrays of as many finite numbers as each row of
    ``starts``, the integers of the first centroids.  Only centroids reach
    the driver.  Rows that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    packed = _packed(vectors, starts.shape[1])
    slices = [starts[:, c : c + BLOCK_COLUMNS].astype(np.int64) for c in range(0, starts.shape[1], BLOCK_COLUMNS)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cut(row) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for block, values in enumerate(row.blocks):
            yield (block, row.pack), np.frombuffer(values, np.int32).reshape(len(row.ids), -1)

    blocks = packed.rdd.flatMap(cut).partitionBy(parts)
    for _ in range(rounds):
        slices = _moved_slices(blocks, _nearest(blocks, slices, parts), slices, parts)
    labels = _nearest(blocks, slices, parts).map(lambda x: (x[0], x[1][0].tolist(), x[1][1].tolist()))
    found = spark.createDataFrame(labels, "pack BIGINT, clusters ARRAY<INT>, distances ARRAY<BIGINT>")
    rows = packed.select("pack", "ids").join(found, "pack").select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("x"))
    centroids = np.concatenate(slices, axis=1)
    return rows.select(
        F.col("x.ids").alias("vec_id"), F.col("x.clusters").alias("cluster"), F.col("x.distances").alias("distance")
    ), centroids


def first_centroids(vectors: DataFrame, count: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The integers of the vectors whose hashed seed and id come first; a vector without an id is never among them."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where(F.col("vec_id").isNotNull()).orderBy(hashed, "embedding").limit(count)
    return np.array([integers(row.embedding) for row in first.collect()], np.int64)


def vector_clusters(vectors: DataFrame, dimensions: int = DIMENSIONS, count: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Every whole vector with its cluster, how tight that is, and a hash of its centroid.

    Vectors of another length, or with a null or infinite component, are
    left out.  With fewer vectors than ``count`` there are fewer clusters.
    """
    spark, kept = vectors.sparkSession, whole_vectors(vectors, dimensions)
    starts = first_centroids(kept, count)
    if not len(starts):
        return spark.createDataFrame(
            [], "vec_id BIGINT, cluster INT, distance BIGINT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING"
        )
    found, centroids = clustered(kept, starts, rounds)
    found = found.checkpoint()
    hashes = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(cluster, inertia.get(cluster, 0), sum(inertia.values()), hashed) for cluster, hashed in enumerate(hashes)],
        "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING",
    )
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.join(F.broadcast(about), "cluster").select(columns)  # one row for each centroid


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters the embeddings around 40 centroids."""
    return vector_clusters(tables.read(spark, tables_dir, "embeddings"))
