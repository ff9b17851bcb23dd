"""Cluster whole-number vectors around centroids, exactly, over blocks with zone maps.

Vectors are sorted along a Hilbert curve and cut into blocks, so neighbours
share a block; each block keeps its smallest and largest value per dimension.
Whatever lies in that box can only be nearest to a few of the centroids, and
only those are compared with the block's vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.llm.vectors import exact_products, is_finite, matrix
from tabrisk.session import read_table

# Vectors of a block.
BLOCK = 256
# Cells of the curve per dimension, as a power of two.
CURVE_BITS = 8


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers, as big-endian bytes.

    Works down from the highest bit: each one says which half of every
    dimension a cell lies in, and how the curve is turned within.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    digits = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return np.packbits(digits.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to something in the box from ``low`` to ``high``.

    The one nearest to the middle rules out all that lie farther away from
    every corner; the difference of two squared distances is linear, so the
    corners decide.
    """
    doubled = 2 * centroids - low - high
    best = centroids[(doubled.astype(np.float64) ** 2).sum(axis=1).argmin()]
    away = centroids - best
    least_lead = (centroids**2).sum(axis=1) - (best**2).sum() - 2 * np.maximum(away * low, away * high).sum(axis=1)
    return np.flatnonzero(least_lead <= 0)


def nearest_centroids(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a block, the smaller number on ties, and its squared distance."""
    some = possible_centroids(low, high, centroids)
    near = centroids[some]
    gaps = (points**2).sum(axis=1)[:, None] + (near**2).sum(axis=1) - 2 * exact_products(points, near)
    first = gaps.argmin(axis=1)
    return some[first], gaps[np.arange(len(points)), first]


def zone_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Sort vectors along the curve and store them in blocks with their boxes.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers (bigint)
    under 2**24 in size.  Rows whose vector is null, holds a null or has not
    exactly ``width`` components take no part.  Repeated ids and vectors stay
    separate rows.
    """
    usable = (F.size("vector") == width) & ~F.exists("vector", F.isnull)
    rows = vectors.where(usable).select("vec_id", "vector")
    low, high = (x or 0 for x in rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first())

    def place(batches):
        for batch in batches:
            cells = ((matrix(batch.column("vector"), width, np.int64) - low) << CURVE_BITS) // (high - low + 1)
            keys = pa.array([k.tobytes() for k in hilbert_keys(cells)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["vec_id", "vector", "key"])

    def cut(batches):
        for batch in batches:
            points = matrix(batch.column("vector"), width, np.int64)
            starts = np.arange(0, len(points), BLOCK)
            if not len(starts):
                continue
            ends = np.append(starts, len(points)).astype(np.int32)
            boxes = [each.reduceat(points, starts, axis=0) for each in (np.minimum, np.maximum)]
            lists = [(ends, batch.column("vec_id")), (ends * width, pa.array(points.ravel()))]
            lists += [(np.arange(len(starts) + 1, dtype=np.int32) * width, pa.array(box.ravel())) for box in boxes]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for at, values in lists],
                                             ["ids", "points", "low", "high"])

    placed = rows.mapInArrow(place, "vec_id bigint, vector array<bigint>, key binary")
    # The id divides large groups of equal vectors between tasks.
    ordered = placed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    return saved(ordered.mapInArrow(cut, "ids array<bigint>, points array<bigint>, low array<bigint>, high array<bigint>"), "zone-blocks")


def _solved(batches, centroids: np.ndarray):
    """Vec_ids, vectors, nearest centroids and squared distances, block by block."""
    for batch in batches:
        low, high = (matrix(batch.column(c), centroids.shape[1], np.int64) for c in ("low", "high"))
        for i in range(batch.num_rows):
            points = batch.column("points")[i].values.to_numpy().reshape(-1, centroids.shape[1])
            yield batch.column("ids")[i].values, points, *nearest_centroids(points, low[i], high[i], centroids)


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid, the number of its vectors, their summed squared distance, and their summed components."""
    shape = len(centroids), centroids.shape[1] + 2

    def run(batches):
        totals = np.zeros(shape, np.int64)
        for _, points, cluster, distance in _solved(batches, centroids):
            np.add.at(totals, cluster, np.hstack([np.ones((len(points), 1), np.int64), distance[:, None], points]))
        cluster, at = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(at), pa.array(totals[cluster, at])], ["cluster", "at", "total"])

    # As many rows as the centroids have components.
    found = blocks.mapInArrow(run, "cluster bigint, at bigint, total bigint").groupBy("cluster", "at").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals[found["cluster"].to_numpy(), found["at"].to_numpy()] = found["total"].to_numpy()
    return totals


def move_centroids(blocks: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Move every centroid to the mean of its vectors, rounded down, ``rounds`` times or until none moves.

    One without vectors stays.
    """
    for _ in range(rounds):
        totals = cluster_totals(blocks, centroids)
        size = totals[:, :1]
        moved = np.where(size > 0, totals[:, 2:] // np.maximum(size, 1), centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return centroids


def assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector in the blocks."""
    def run(batches):
        for ids, _, cluster, distance in _solved(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def cluster_embeddings(spark: SparkSession, data_dir: str, clusters: int = 8, rounds: int = 10, seed: int = 3, width: int = 64) -> DataFrame:
    """Cluster of every embedding, its distance, and the inertia of the cluster and of all.

    Components are scaled to whole numbers of 1/1024.  The first centroids
    are the vectors whose ids come first by a seeded hash.
    """
    rows = read_table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding")) & (F.size("embedding") == width))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    blocks = zone_blocks(vectors, width)
    centroids = move_centroids(blocks, np.array([r.vector for r in first]), rounds)
    inertia = cluster_totals(blocks, centroids)[:, 1].tolist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = spark.createDataFrame([(i, inertia[i], sum(inertia), digests[i]) for i in range(len(inertia))],
                                 "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per centroid.
    return assign_clusters(blocks, centroids).join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
