"""Exact search of the vectors with the largest inner product, by Voronoi cells.

Pivots split the vectors into cells.  A query is first solved in its own cell,
which gives the score that a better answer must reach.  A cell's radius
bounds the inner product of a query with anything in it, so the query then
visits only the cells whose bound reaches that score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.llm.blocks import block_join, saved
from tabrisk.llm.vectors import exact_products, is_finite, matrix, squared_distances
from tabrisk.session import read_table

PIVOTS = 64
# Vectors of a cell that one task holds at a time.
BLOCK = 4096
QUERIES = 1024
CELL_BLOCKS = 1 << 32


def _top(k: int, width: int):
    def build(rows: pa.Table):
        rows = rows.sort_by("vec_id")
        return rows.column("vec_id").to_numpy(), matrix(rows.column("vector"), width, np.int64)

    def solve(members, rows: pa.RecordBatch):
        ids, vectors = members
        for low in range(0, rows.num_rows, QUERIES):
            part = rows.slice(low, QUERIES)
            queries = part.column("vec_id").to_numpy()
            scores = exact_products(matrix(part.column("vector"), width, np.int64), vectors)
            own = queries[:, None] == ids
            scores[own] = np.iinfo(np.int64).min
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), np.iinfo(np.int64).min)
            q, m = np.nonzero((scores >= least[:, None]) & ~own)
            order = np.lexsort((m, -scores[q, m], q))
            q, m = q[order], m[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k
            q, m = q[keep], m[keep]
            yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(ids[m]), pa.array(scores[q, m])], ["query_id", "vec_id", "score"])

    return build, solve


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query with any other vector.

    ``vectors`` has vec_id and ``vector``, an array of integers (bigint).  Rows
    with a null vec_id, vector or component take no part; a shorter vector counts as
    ending in zeros.  Rows that share a vec_id count as one.  Ties go to the
    smaller vec_id; a query with fewer than ``k`` candidates gets them all.
    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = vectors.where(is_finite(F.col("vector")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = saved(rows, "search-vectors")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(pivots).collect()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = np.zeros((max(len(chosen), 1), width))
    for i, row in enumerate(chosen):
        centres[i, :len(row.vector)] = row.vector

    def assign(batches):
        for batch in batches:
            gaps = squared_distances(matrix(batch.column("vector"), width), centres)
            cell = gaps.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(np.sqrt(gaps[np.arange(len(cell)), cell]))],
                                             ["vec_id", "vector", "cell", "distance"])

    cells = saved(rows.mapInArrow(assign, "vec_id bigint, vector array<bigint>, cell bigint, distance double"), "search-cells")
    summary = {r.cell: (r.n, r.radius) for r in cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()}
    blocks = np.array([-(-summary.get(c, (0, 0))[0] // BLOCK) for c in range(len(centres))])
    radius = np.array([summary.get(c, (0, 0.0))[1] for c in range(len(centres))])
    parts = F.element_at(F.array(*(F.lit(max(int(b), 1)) for b in blocks)), (F.col("cell") + 1).cast("int"))
    members = cells.select((F.col("cell") * CELL_BLOCKS + F.pmod(F.xxhash64("vec_id"), parts)).alias("block"), "vec_id", "vector")

    def visit(batches):
        """Blocks that a query goes to: without a score to reach its own cell's, else those of other cells that may reach it."""
        for batch in batches:
            queries, own = matrix(batch.column("vector"), width), batch.column("cell").to_numpy()
            least = np.asarray(batch.column("least").to_numpy(zero_copy_only=False), np.float64)
            bound = queries @ centres.T + np.sqrt((queries**2).sum(1))[:, None] * radius * (1 + 1e-9) + 1
            home = own[:, None] == np.arange(len(centres))
            first = batch.column("first").to_numpy(zero_copy_only=False)[:, None]
            q, c = np.nonzero(np.where(first, home, ~home & ~(bound < least[:, None])) & (blocks > 0))
            times = blocks[c]
            turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = pa.array(np.repeat(q, times))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(c, times) * CELL_BLOCKS + turn), batch.column("vec_id").take(at), batch.column("vector").take(at)],
                                             ["block", "vec_id", "vector"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answers(queries: DataFrame) -> DataFrame:
        return block_join(members, queries.mapInArrow(visit, "block bigint, vec_id bigint, vector array<bigint>"), *_top(k, width),
                          "query_id bigint, vec_id bigint, score bigint")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = cells.where(is_query).select("vec_id", "vector", "cell")
    near = saved(ranked(answers(queries.withColumns({"least": F.lit(None).cast("double"), "first": F.lit(True)}))), "search-first")
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    far = answers(queries.join(least, "vec_id", "left").withColumn("first", F.lit(False)))
    return ranked(near.drop("rank").unionByName(far)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches of every fiftieth embedding among all others, on components scaled to integers."""
    rows = read_table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
