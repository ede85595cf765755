"""Exact k-means over vectors kept in zone-mapped blocks.

The vectors are laid out once along a Hilbert curve and cut into blocks, each
with the smallest and largest value of every component: its box.  A centroid
that another one beats everywhere in a block's box can't be nearest to any of
its vectors, so only the other centroids are compared with the block, all of
its vectors at once.  Every round reads the blocks and sends the sums of its
clusters, never vectors, through a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import save
from sluice.sources.tables import table_path

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Steps in one unit of a component.
SCALE = 256
BLOCK_ROWS = 256
#: The curve runs through this many directions, with so many bits for each.
CURVE_WAYS, CURVE_BITS = 12, 5

BLOCK = "ids array<long>, low binary, high binary, vectors binary"


def whole_steps(values: np.ndarray, components: int) -> np.ndarray:
    """Component values as whole steps, in doubles that give exact squared distances.

    Larger values than that allows (16,384 for 64 components) count as the largest.
    """
    limit = 1 << (51 - (components - 1).bit_length()) // 2
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * values.astype(float)), -limit, limit)


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of every row of non-negative integers below ``2**bits``.

    The axes are turned and mirrored from the highest bit down so that cells
    that follow each other touch; their bits then interleave.
    """
    axes = places.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(axes)):
            is_set = (axes[axis] >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(is_set, below, swapped)
            axes[axis] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    keys = np.zeros(len(places), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to a vector in the box from ``low`` to ``high``.

    All are held against the one nearest to the middle of the box.  How much
    farther that one is than another is linear in the vector, so its largest
    value lies at a corner of the box.  Ties stay.
    """
    squares = (centroids ** 2).sum(axis=1)
    best = ((centroids - (low + high) / 2) ** 2).sum(axis=1).argmin()
    slope = 2 * (centroids - centroids[best])
    most = (slope * np.where(slope > 0, high, low)).sum(axis=1) + squares[best] - squares
    return np.flatnonzero(most >= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid (of equals the first) and squared distance of every vector."""
    squares = (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(axis=1)
    place = squares.argmin(axis=1)
    return place, squares[np.arange(len(vectors)), place]


def _keyed(starts: np.ndarray) -> Callable:
    """Encode vectors and place them on the curve, scaled by the spread of the ``starts``."""
    ways = np.random.default_rng(0).choice([-1.0, 1.0], (starts.shape[1], CURVE_WAYS))
    middle, spread = (starts @ ways).mean(axis=0), np.maximum((starts @ ways).std(axis=0), 1)
    cells = 1 << CURVE_BITS

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, starts.shape[1])
            steps = whole_steps(values, starts.shape[1])
            places = np.clip(((steps @ ways - middle) / spread + 2.5) * (cells / 5), 0, cells - 1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "key": hilbert_keys(places.astype(np.int64), CURVE_BITS),
                "vector": pa.array([row.tobytes() for row in steps.astype("<i4")], pa.binary())})

    return keyed


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("vec_id")
        packed = batch.column("vector").to_pylist()
        rows = []
        for at in range(0, len(packed), BLOCK_ROWS):
            data = b"".join(packed[at:at + BLOCK_ROWS])
            vectors = np.frombuffer(data, dtype="<i4").reshape(-1, len(packed[at]) // 4)
            rows.append((ids.slice(at, BLOCK_ROWS).to_pylist(), vectors.min(axis=0).tobytes(),
                         vectors.max(axis=0).tobytes(), data))
        ids, low, high, data = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_pydict({
            "ids": pa.array(ids, pa.list_(pa.int64())), "low": pa.array(low, pa.binary()),
            "high": pa.array(high, pa.binary()), "vectors": pa.array(data, pa.binary())})


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, cluster numbers and squared distances of every block of a batch."""
    for low, high, data in zip(*(batch.column(c).to_pylist() for c in ("low", "high", "vectors"))):
        box = [np.frombuffer(b, dtype="<i4").astype(float) for b in (low, high)]
        vectors = np.frombuffer(data, dtype="<i4").reshape(-1, centroids.shape[1]).astype(float)
        some = candidates(*box, centroids)
        place, squares = nearest(vectors, centroids[some])
        yield vectors, some[place], squares


def to_blocks(vectors: DataFrame, starts: np.ndarray) -> DataFrame:
    """Lay ``vec_id, vector`` out in blocks along the curve; one shuffle."""
    keyed = vectors.mapInArrow(_keyed(starts), "vec_id long, key long, vector binary")
    # Equal vectors share a key; a hash of the id lets a range border fall between them.
    placed = keyed.repartitionByRange("key", F.xxhash64("vec_id")).sortWithinPartitions("key")
    return save(placed.select("vec_id", "vector").mapInArrow(_blocks, BLOCK), "vector-blocks")


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Replace every centroid by the floored mean of its vectors; one without any stays."""
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, width), dtype=np.int64)
        for batch in batches:
            for vectors, cluster, _ in _assigned(batch, centroids):
                counts += np.bincount(cluster, minlength=k)
                # Sums of one block are exact in doubles.
                sums += (np.eye(k)[:, cluster] @ vectors).astype(np.int64)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": held.astype(np.int32), "n": counts[held],
                                          "sums": pa.array(sums[held].tolist(), pa.list_(pa.int64()))})

    found = blocks.mapInArrow(summed, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums"))
    moved = centroids.copy()
    for row in found.collect():  # one row per cluster
        moved[row.cluster] = [int(total) // row.n for total in row.sums]
    return moved


def cluster_vectors(table: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    seed: int = SEED) -> DataFrame:
    """Cluster the ``embedding`` vectors of ``table`` around ``k`` centroids.

    Vectors with another number of ``components``, or with a null, infinite or
    undefined one, are left out.  Components become whole 256ths, rounded down,
    and all arithmetic on them is exact.  The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``.  Each of the ``rounds``
    assigns every vector to its nearest centroid (of equals the one with the
    smaller number) and moves the centroids to the floored means.

    The result has one row per vector kept: ``vec_id``, ``cluster``,
    ``distance`` (squared, in 256ths), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), and
    ``centroid_sha256``.  Repeated rows all count.  Vectors without an id are
    clustered, but start no centroid unless there are too few others.  With
    fewer vectors than ``k`` each of them starts one.  No vectors, no rows.
    """
    usable = (F.size("vector") == components) & F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf")))
    vectors = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.filter(usable)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        first = [[None, [0.0] * components]]
    centroids = whole_steps(np.array([row[1] for row in first]), components)
    blocks = to_blocks(vectors, centroids)
    for _ in range(rounds):
        moved = next_centroids(blocks, centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").flatten()
            found = [(cluster, squares) for _, cluster, squares in _assigned(batch, centroids)]
            if found:
                cluster, squares = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": cluster.astype(np.int32),
                                                  "distance": squares.astype(np.int64)})

    members = save(blocks.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = [hashlib.sha256(",".join(str(int(x)) for x in row).encode()).hexdigest() for row in centroids]
    totals = members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    totals = {row.cluster: int(row.total) for row in totals.collect()}  # one row per cluster
    # The broadcast side has one row per cluster.
    facts = members.sparkSession.createDataFrame(
        [(c, min(total, 2**63 - 1), min(sum(totals.values()), 2**63 - 1), digests[c]) for c, total in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of all vectors in ``embeddings``."""
    return cluster_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
