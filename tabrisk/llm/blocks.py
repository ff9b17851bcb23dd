"""Joins of members with probes inside bounded blocks, and components of the links found."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.session import stored as saved


def block_join(members: DataFrame, probes: DataFrame, build: Callable[[pa.Table], object],
               solve: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str,
               order: str = "probe") -> DataFrame:
    """Meet every probe with the members of its block.

    Both inputs have the same columns, among them ``block`` (bigint).  A task
    holds the members of one block at a time, so the caller bounds a block's
    members; probes stream past and may be any number.  Either come sorted by
    ``order``.
    """
    rows = members.withColumn("probe", F.lit(0)).unionByName(probes.withColumn("probe", F.lit(1)))
    rows = rows.repartition("block").sortWithinPartitions("block", "probe", order)

    def run(batches):
        block, held, built = None, [], None
        for batch in batches:
            key = batch.column("block").to_numpy(zero_copy_only=False)
            probe = batch.column("probe").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (probe[1:] != probe[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(key)]):
                if a == b:
                    continue
                if key[a] != block:
                    block, held, built = key[a], [], None
                part = batch.slice(a, b - a)
                if not probe[a]:
                    held.append(part)
                elif held or built is not None:
                    if built is None:
                        built, held = build(pa.Table.from_batches(held).combine_chunks()), []
                    yield from solve(built, part)

    return rows.mapInArrow(run, schema)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches over the edges ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        root = new[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


LINKS = "doc_id bigint, links bigint, root bigint"


def found_links(ids: np.ndarray, member_ids: np.ndarray, copies: np.ndarray, alike: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links of a block's probes (rows of ``alike``) with its members (columns).

    Gives each probe its number of links, copies counted, and every node the
    smallest one that it reaches inside the block: as many rows as there are
    nodes, not pairs.
    """
    a, b = np.nonzero(alike)
    if not len(a):
        return
    nodes = np.union1d(ids, member_ids)
    root = nodes[local_roots(len(nodes), np.searchsorted(nodes, ids[a]), np.searchsorted(nodes, member_ids[b]))]
    links = np.zeros(len(nodes), np.int64)
    links[np.searchsorted(nodes, ids)] = alike @ copies
    linked = (links > 0) | (root != nodes)
    yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (nodes, links, root)], ["doc_id", "links", "root"])


def link_classes(links: DataFrame) -> DataFrame:
    """Number of links and smallest linked id of every id in the rows of ``found_links``.

    Returns ``head``, ``links`` and ``component``.
    """
    counts = links.groupBy(F.col("doc_id").alias("head")).agg(F.sum("links").alias("links"))
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    return counts.join(classes.withColumnRenamed("node", "head"), "head")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge.

    ``edges`` has the bigint columns ``a`` and ``b``.  Rounds of joining all
    neighbours to the smallest one halve the distances until every component
    is a star; a round's rows never exceed twice the edges, and its table is
    written to the shared folder.  Returns ``node`` and ``component``.
    """
    pairs = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "components")
    while True:
        parents = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        inner = pairs.select(F.col("b").alias("a")).distinct().join(parents, "a", "left_semi")
        if parents.where("n > 1").isEmpty() and inner.isEmpty():
            break
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        pairs = saved(small.union(low.select("a", "low")).distinct(), "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
