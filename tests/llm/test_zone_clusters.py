"""Clusters against plain integer k-means, and what blocks rule out."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from sluice.llm import zone_clusters as zc


def plain_clusters(rows, k=40, rounds=5, components=64, seed=2):
    """Python integers throughout: vec_id, cluster, distance, sums and digest of every usable row."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            held = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if held:
                centroids[j] = [sum(x) // len(held) for x in zip(*held)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = [sum(d for d, c in found if c == j) for j in range(len(centroids))]
    return sorted((i, c, d, total[c], sum(total), digest[c]) for (i, _), (d, c) in zip(kept, found))


def table(spark, rows):
    """Extra columns have names that the operator also uses."""
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows],
                                 "vec_id long, embedding array<float>, cluster int, key string")


def test_equals_plain_clusters(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(size=8) * 0.05).astype(np.float32).tolist()) for i in range(700)]
    same = np.float32([0.5] * 8).tolist()
    rows += [(i, same) for i in range(700, 900)] + [(5000, [0.0] * 8), (5001, [-0.0] * 8)]
    odd = [(6000, None), (6001, []), (6002, [1.0] * 7), (6003, [None] + [1.0] * 7), (6004, [float("nan")] + [1.0] * 7),
           (6005, [float("-inf")] + [1.0] * 7)]
    found = zc.cluster_vectors(table(spark, rows + odd), k=9, components=8).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, k=9, components=8)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [9.0, 9.0]), (2, [1e30, -1e30])]
    found = zc.cluster_vectors(table(spark, rows), k=2, components=2).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "2", "None"]
    assert len(zc.cluster_vectors(table(spark, rows), k=40, components=2).collect()) == 4
    assert zc.cluster_vectors(table(spark, rows).limit(0), components=2).count() == 0


def test_given_vectors(spark, sf001):
    found = zc.embedding_clusters(spark, sf001).collect()
    given = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert sorted(map(tuple, found)) == plain_clusters([tuple(r) for r in given])


def test_hilbert_neighbours_touch():
    side = 8
    cells = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    keys = zc.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(side ** 3))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_what_is_never_nearest():
    rng = np.random.default_rng(1)
    ruled_out = 0
    for _ in range(200):
        centroids = rng.integers(-50, 50, (12, 4)).astype(float)
        vectors = rng.integers(-50, 50, 4) + rng.integers(-9, 9, (60, 4)).astype(float)
        some = zc.candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        assert set(zc.nearest(vectors, centroids)[0]) <= set(some)
        ruled_out += len(centroids) - len(some)
    assert ruled_out > 1000
