import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tagpulse.llm import centroids

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, cluster STRING, pack INT"


def _expected(rows, dimensions, count, rounds):
    """Lloyd's algorithm spelled out with Python's integers."""
    kept = [(i, [max(-(1 << 27), min(1 << 27, math.floor(256 * x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in starts[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centres)]
    found = [(i, nearest(v)) for i, v in kept]
    inertia = [sum(d for _, (d, k) in found if k == j) for j in range(len(centres))]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, k, d, inertia[k], sum(inertia), hashes[k]) for i, (d, k) in found), key=str)


@pytest.mark.parametrize("dimensions, count, rounds, together", [(64, 40, 5, 1024), (5, 4, 3, 7), (40, 3, 1, 2), (3, 500, 2, 50)])
def test_clusters_equal_a_plain_version(spark, monkeypatch, dimensions, count, rounds, together):
    monkeypatch.setattr(centroids, "ROWS_TOGETHER", together)
    rng = random.Random(dimensions)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(dimensions)], "x", 1) for i in range(250)]
    same = [1.0] * dimensions
    rows += [(900 + i, same, None, None) for i in range(90)] + [(7, same, None, None), (None, same, None, None)]
    rows += [(990, None, "x", 1), (991, [], "x", 1), (992, [0.5] * (dimensions - 1), "x", 1), (993, [1e30] * dimensions, "x", 1)]
    rows += [(994, [bad] + [0.0] * (dimensions - 1), "x", 1) for bad in (None, math.inf, -math.inf, math.nan)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = centroids.vector_clusters(table, dimensions, count, rounds).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows, dimensions, count, rounds)


def test_no_whole_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5], None, None)], SCHEMA)
    assert centroids.vector_clusters(table).count() == 0
    assert centroids.vector_clusters(table.where(F.lit(False))).count() == 0
