"""Documents whose sets of five-word runs are alike, found with a MinHash forest.

Each tree of the forest sorts documents by a sequence of min-hashes; those
that share a prefix hang below one node.  Long prefixes find close copies
only, so the prefix is shortened until documents at the threshold meet in
some tree with the target probability.  Documents that meet are compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import LINKS, block_join, connected_components, found_links, link_classes, saved
from tabrisk.llm.words import mix, shingle_hashes, slices, split_words
from tabrisk.session import read_table

SHINGLE = 5
THRESHOLD = 0.8
TREES = 16
LONGEST_PREFIX = 8
RECALL = 0.998
# Members of a block: documents, and words in all of them together.
BLOCK_DOCUMENTS = 1000
BLOCK_WORDS = 1_000_000
# Shingles that more members share are counted by matrix products.
RARE = 8


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """Shorten the prefix until two documents at the threshold share one in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _sketch(trees: int, prefix: int):
    seeds = mix(np.arange(1, trees * prefix + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_hashes(words := split_words(part.column("text")), SHINGLE)
                full = np.flatnonzero(np.diff(first))
                key, nodes = np.zeros(part.num_rows, np.uint64), np.zeros((part.num_rows, trees), np.uint64)
                if len(full):
                    begins, small = first[full], (hashes >> np.uint64(32)).astype(np.uint32)
                    key[full] = np.add.reduceat(mix(hashes), begins)
                    for t in range(trees):
                        node = np.full(len(full), t, np.uint64)
                        for k in range(prefix):
                            low = np.minimum.reduceat((small ^ seeds[t * prefix + k]) * seeds[t * prefix + k], begins)
                            node = mix(node * np.uint64(0x9E3779B97F4A7C15) + low)
                        nodes[full, t] = node
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * trees, pa.int32()), pa.array(nodes.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(key.view(np.int64)), pa.array(np.diff(words.first)), lists], ["doc_id", "copy_key", "n_words", "nodes"])

    return run


def _shingle_sets(batches):
    """Distinct shingles of each document, sorted."""
    for batch in batches:
        for part in slices(batch):
            hashes, first = shingle_hashes(split_words(part.column("text")), SHINGLE)
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=part.num_rows))])
            sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[new].view(np.int64)))
            names = ["component", "parts", "doc_id", "copies"]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), sets], [*names, "shingles"])


def _sets(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies, set sizes and shingles of a batch, each document once."""
    ids = rows.column("doc_id").to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column("doc_id").to_numpy()
    once = np.concatenate([[True], ids[1:] != ids[:-1]])
    if not once.all():
        rows, ids = rows.filter(pa.array(once)), ids[once]
    lists = rows.column("shingles")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return ids, np.asarray(rows.column("copies")), np.asarray(lists.value_lengths()), np.asarray(lists.flatten())


class _Members:
    """Shingles of a block's members, each with the members that have it."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.copies, self.sizes, values = _sets(rows)
        owner = np.repeat(np.arange(len(self.ids)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.owner = owner[order]
        self.shingles, self.begin, self.count = np.unique(values[order], return_index=True, return_counts=True)

    def overlaps(self, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Shingles that each probe shares with each member."""
        n = len(self.ids)
        probe = np.repeat(np.arange(len(sizes)), sizes)
        at = np.minimum(np.searchsorted(self.shingles, values), len(self.shingles) - 1)
        found = self.shingles[at] == values
        probe, at = probe[found], at[found]
        rare = self.count[at] <= RARE
        times = self.count[at[rare]]
        ends = np.cumsum(times)
        where = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - times, times) + np.repeat(self.begin[at[rare]], times)
        shared = np.bincount(np.repeat(probe[rare], times) * n + self.owner[where], minlength=len(sizes) * n).reshape(len(sizes), n).astype(np.float32)
        common, column = np.unique(at[~rare], return_inverse=True)
        for low in range(0, len(common), 2048):
            chosen = common[low:low + 2048]
            own = np.zeros((n, len(chosen)), np.float32)
            for c, k in enumerate(chosen):
                own[self.owner[self.begin[k]:self.begin[k] + self.count[k]], c] = 1
            theirs = np.zeros((len(sizes), len(chosen)), np.float32)
            inside = (column >= low) & (column < low + 2048)
            theirs[probe[~rare][inside], column[inside] - low] = 1
            shared += theirs @ own.T
        return shared


def _compare(threshold: float):
    def solve(members: _Members, rows: pa.RecordBatch):
        for low in range(0, rows.num_rows, BLOCK_DOCUMENTS):
            ids, _, sizes, values = _sets(rows.slice(low, BLOCK_DOCUMENTS))
            shared = members.overlaps(sizes, values)
            alike = shared * (1 + threshold) >= threshold * (sizes[:, None] + members.sizes) - 1e-3
            alike &= ids[:, None] != members.ids
            yield from found_links(ids, members.ids, members.copies, alike)

    return solve


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word runs is at least ``threshold``; case and punctuation do not
    count.  A text of one to four words has one run.  A null text or one
    without words is linked to nothing.  Copies are compared as one document
    and counted as many; rows that share a doc_id count as one document, those
    without one take no part.
    Returns doc_id, ``class_id`` (smallest doc_id reachable over links),
    ``n_links`` and ``kept`` (the document stands for its class).
    """
    sketch = _sketch(TREES, prefix_length(threshold, recall))
    sketches = saved(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, copy_key bigint, n_words bigint, nodes array<bigint>")
                     .dropDuplicates(["doc_id"]), "near-duplicate-sketches")
    copy = ["copy_key", "n_words"]
    heads = sketches.where("n_words > 0").groupBy(*copy).agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("copies"))
    heads = saved(heads, "near-duplicate-heads")
    nodes = sketches.join(heads.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("nodes").alias("node"))
    met = nodes.groupBy("node").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(nodes.join(met, "node").select(F.col("doc_id").alias("a"), "b").where("a <> b"))
    members = groups.join(heads, F.col("node") == F.col("head")).select("component", "head", "copies", "n_words")
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_words") / BLOCK_WORDS)).cast("int")
    members = members.join(members.groupBy("component").agg(parts.alias("parts")), "component")
    sets = (docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("head")).select("component", "parts", "doc_id", "copies", "text")
            .mapInArrow(_shingle_sets, "component bigint, parts int, doc_id bigint, copies bigint, shingles array<bigint>"))
    sets = saved(sets, "near-duplicate-sets")
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    columns = [F.col(c) for c in ("doc_id", "copies", "shingles")]
    links = saved(block_join(sets.select(F.xxhash64("component", part).alias("block"), *columns),
                             sets.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
                                 F.xxhash64("component", F.col("part").cast("bigint")).alias("block"), *columns),
                             _Members, _compare(threshold), LINKS, order="doc_id"), "near-duplicate-links")
    heads = heads.join(link_classes(links), "head", "left")
    return sketches.select("doc_id", *copy).join(heads, copy, "left").select(
        "doc_id", F.coalesce("component", "head", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        (F.coalesce("component", "head", "doc_id") == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
