"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals unit vectors to inverted lists; what is left of a
vector is stored as one short code per group of components.  A query visits
every list that could hold a vector within reach, reads distances to the
codes from small tables, and computes the exact cosine for those that the
code's own error leaves possible.  Both bounds follow from the triangle
inequality, so no link is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import LINKS, block_join, found_links, link_classes, saved
from tabrisk.llm.vectors import is_finite, matrix, squared_distances
from tabrisk.session import read_table

THRESHOLD = 0.93
# Vectors that the quantiser learns from; all are indexed.
FIT_VECTORS = 10_000
LISTS = 32
SUBSPACES = 8
CODES = 64
# Vectors of a list that one task holds at a time, and queries compared at once.
BLOCK = 4096
QUERIES = 512


def _centres(points: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``n`` clusters at most (Lloyd's algorithm from evenly spaced points)."""
    centres = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = squared_distances(points, centres).argmin(axis=1)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Centres of the lists, and the code words of each subspace for what is left."""

    lists: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray) -> Quantiser:
        lists = _centres(points, LISTS)
        rest = points - lists[squared_distances(points, lists).argmin(axis=1)]
        return cls(lists, [_centres(part, CODES) for part in np.array_split(rest, SUBSPACES, axis=1)])

    def encode(self, points: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each point and the distance between it and what they stand for."""
        parts = np.array_split(points - self.lists[cells], SUBSPACES, axis=1)
        codes = np.stack([squared_distances(p, w).argmin(axis=1) for p, w in zip(parts, self.words)], axis=1)
        left = sum(((p - w[c]) ** 2).sum(axis=1) for p, w, c in zip(parts, self.words, codes.T))
        return codes.astype(np.uint8), np.sqrt(left)

    def distances(self, points: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each point to what each code of a list stands for, summed from tables."""
        total = np.zeros((len(points), len(codes)), np.float32)
        for part, words, code in zip(np.array_split(points - self.lists[cell], SUBSPACES, axis=1), self.words, codes.T):
            total += squared_distances(part, words).astype(np.float32)[:, code]
        return np.sqrt(total)

    def probes(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each point's own list, and every list with room for a vector within ``reach`` of it.

        A vector of another list lies behind the plane halfway between the two
        centres, so the distance to that plane decides.
        """
        gaps = squared_distances(points, self.lists)
        own = gaps.argmin(axis=1)
        apart = np.sqrt(squared_distances(self.lists, self.lists))[own]
        return own, gaps - gaps.min(axis=1)[:, None] <= 2 * apart * reach + 1e-6


def _unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, initial=0)[:, None]
    return points / np.sqrt((points**2).sum(axis=1))[:, None]


def duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``threshold``.

    ``vectors`` has vec_id, embedding and label.  A vector that is null, all
    zeros or holds null or non-finite components, or one without a label, is
    linked to nothing; a shorter one counts as ending in zeros.  Equal vectors
    are compared once and counted as many; of rows that share a vec_id one
    counts, and those without one take no part.  Returns per vector vec_id, ``n_links``, ``component_id`` (the
    smallest vec_id reachable over links) and ``kept``.
    """
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select("vec_id", "r.*")
    rows = saved(rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumns(
        {"key": F.xxhash64("embedding"), "key2": F.hash("embedding")}), "duplicate-vectors")
    copy = ["label", "key", "key2"]
    heads = rows.where("usable").groupBy(*copy).agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies"))
    points = heads.join(rows.select("vec_id", "embedding"), F.col("head") == F.col("vec_id")).select("vec_id", "copies", "label", "embedding")
    sample = [r.embedding for r in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("embedding").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = rows.where("usable").agg(F.max(F.size("embedding"))).first()[0]
    quantiser = Quantiser.fit(_unit(matrix(pa.array(sample, pa.list_(pa.float64())), width)))
    reach = math.sqrt(max(2 - 2 * threshold, 0)) + 1e-6

    def index(batches):
        for batch in batches:
            unit = _unit(matrix(batch.column("embedding"), width))
            own, near = quantiser.probes(unit, reach)
            codes, error = quantiser.encode(unit, own)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(near.sum(axis=1))]), pa.int32()), pa.array(np.nonzero(near)[1], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error), lists],
                                             [*batch.schema.names, "list", "codes", "error", "probes"])

    fields = "vec_id bigint, copies bigint, label {}, embedding {}, ".format(*(rows.schema[n].dataType.simpleString() for n in ("label", "embedding")))
    indexed = saved(points.mapInArrow(index, fields + "list int, codes binary, error double, probes array<int>"), "duplicate-index")
    columns = ["vec_id", "copies", "label", "embedding", "list", "codes", "error"]
    # Lists that fit into one block together share it, so a query is sent once for all of them.
    shards = indexed.groupBy("label").agg(F.least(F.lit(LISTS), F.ceil(F.count(F.lit(1)) / BLOCK)).cast("int").alias("shards"))
    sharded = indexed.join(shards, "label").withColumn("shard", F.col("list") % F.col("shards"))
    sizes = sharded.groupBy("label", "shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    members = sharded.join(sizes, ["label", "shard"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    visited = F.array_distinct(F.transform("probes", lambda p: p % F.col("shards")))
    probes = sharded.withColumn("shard", F.explode(visited)).join(sizes, ["label", "shard"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("label", "shard", "part").alias("block")

    def build(members: pa.Table):
        members = members.sort_by("list")
        return (*(members.column(n).to_numpy() for n in ("vec_id", "copies", "label", "error", "list")), _unit(matrix(members.column("embedding"), width)),
                np.frombuffer(b"".join(members.column("codes").to_pylist()), np.uint8).reshape(-1, SUBSPACES))

    def solve(members, rows: pa.RecordBatch):
        ids, copies, labels, error, lists, units, codes = members
        for low in range(0, rows.num_rows, QUERIES):
            part = rows.slice(low, QUERIES)
            own, unit = part.column("vec_id").to_numpy(), _unit(matrix(part.column("embedding"), width))
            near = quantiser.probes(unit, reach)[1]
            close = np.zeros((len(own), len(ids)), bool)
            for cell in np.unique(lists):
                q, (a, b) = np.flatnonzero(near[:, cell]), np.searchsorted(lists, [cell, cell + 1])
                close[q, a:b] = quantiser.distances(unit[q], cell, codes[a:b]) <= reach + error[a:b] + 1e-3
            close &= (own[:, None] != ids) & (part.column("label").to_numpy()[:, None] == labels)
            q, m = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            alike = close[np.ix_(q, m)] & (unit[q] @ units[m].T >= threshold)
            yield from found_links(own[q], ids[m], copies[m], alike)

    links = saved(block_join(members.select(block, *columns), probes.select(block, *columns), build, solve, LINKS), "duplicate-links")
    heads = heads.join(link_classes(links), "head", "left")
    found = rows.join(heads, [rows[c] == heads[c] for c in copy] + [rows["usable"]], "left")
    component = F.coalesce("component", "head", "vec_id")
    return found.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding among those of its label."""
    return duplicate_vectors(read_table(spark, data_dir, "embeddings"))
