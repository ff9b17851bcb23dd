"""Passages that documents repeat from other documents, small changes included.

Runs of five words, winnowed, are the seeds.  A seed that several documents
have ties each of them to the first.  The seeds that two documents share are
chained: in order in both texts, with a price on the gaps between them; a
single seed is a chain too.  The words around a chain are then aligned, which
finds where the repeated part really begins and ends.  Parts that adjoin are
joined, whichever documents they come from, and what is long and alike enough
is a passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.llm.words import shingle_hashes, slices, split_words, winnow
from tabrisk.session import read_table

# Where a fifth of 50 words differs, five neighbouring ones are still equal in nearly every case.
SEED = 5
# No longer than a seed, so the seeds of an exact passage cover it without gaps.
WINDOW = 5
MIN_WORDS = 50
# Price of each word between two seeds of a chain, in either text.
GAP_PRICE = 0.1
# A part may go on behind differing words if more equal ones follow; the likeness is judged on whole passages.
MISMATCH_PRICE = 1
# Words aligned on either side of a chain; chains on both sides of a stretch without seeds so meet across twice as many.
MARGIN = 50


def _seeds(batches):
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            hashes, first = shingle_hashes(words, SEED)
            at = winnow(hashes, first, WINDOW)
            text = np.searchsorted(first, at, "right") - 1
            long = np.diff(words.first)[text] >= SEED
            at, text = at[long], text[long]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), part.column("doc_id").take(pa.array(text)), pa.array((at - first[text]).astype(np.int32))],
                ["seed", "doc_id", "at"])


def _matches(batches):
    """Seeds that an earlier document has, with their first place there; rows come sorted by seed, doc_id and place."""
    head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        seed, doc, at = (batch.column(n).to_numpy() for n in ("seed", "doc_id", "at"))
        if head is not None:
            seed, doc, at = (np.concatenate([[h], c]).astype(c.dtype) for h, c in zip(head, (seed, doc, at)))
        new = np.concatenate([[True], seed[1:] != seed[:-1]])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        head = seed[first[-1]], doc[first[-1]], at[first[-1]]
        later = np.flatnonzero(doc != doc[first])
        source = first[later]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[later], doc[source], at[later], at[source])], ["doc_id", "source_id", "at", "source_at"])


class _Best:
    """Fenwick tree of the best score among all positions up to one."""

    def __init__(self, n: int) -> None:
        self.cells = [(0.0, -1)] * (n + 1)

    def put(self, at: int, score: tuple[float, int]) -> None:
        at += 1
        while at < len(self.cells):
            if score > self.cells[at]:
                self.cells[at] = score
            at += at & -at

    def before(self, at: int) -> tuple[float, int]:
        best = (0.0, -1)
        while at > 0:
            best = max(best, self.cells[at])
            at -= at & -at
        return best


def chain_matches(ours: list[int], theirs: list[int]) -> list[list[int]]:
    """Chains of matches that rise in both texts, best first; each match is in one chain at most.

    ``ours`` is sorted.  A chain earns ``SEED`` per match and pays
    ``GAP_PRICE`` for each word that it moves on in either text, so distant
    matches start chains of their own.
    """
    places = sorted(set(theirs))
    tree = _Best(len(places))
    score, back, waiting = [0.0] * len(ours), [-1] * len(ours), []
    for i, (p, q) in enumerate(zip(ours, theirs)):
        while waiting and ours[waiting[0]] < p:
            j = waiting.pop(0)
            tree.put(bisect_left(places, theirs[j]), (score[j] + GAP_PRICE * (ours[j] + theirs[j]), j))
        reach, j = tree.before(bisect_left(places, q))
        gain = reach - GAP_PRICE * (p + q) if j >= 0 else 0.0
        score[i] = SEED + max(gain, 0.0)
        back[i] = j if gain > 0 else -1
        waiting.append(i)
    chains, used = [], [False] * len(ours)
    for i in sorted(range(len(ours)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _groups(batches, keys: list[str]) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with equal keys, across the batches of a sorted stream."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1), batch.num_rows]
        if held and any(held[-1].column(k)[0].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _chains(batches):
    """Chains of the matches between a document and a source, as runs of equal shift between the texts."""
    rows = []
    for group in _groups(batches, ["doc_id"]):
        doc, number = group.column("doc_id")[0].as_py(), 0
        source, at, there = (group.column(n).to_numpy() for n in ("source_id", "at", "source_at"))
        cuts = [0, *(np.flatnonzero(source[1:] != source[:-1]) + 1).tolist(), len(source)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            ours, shift = at[a:b], there[a:b] - at[a:b]
            if b - a == 1 or (shift == shift[0]).all() and (np.diff(ours) * 2 * GAP_PRICE < SEED).all():
                rows.append((doc, int(source[a]), number, [int(ours[0])], [int(ours[-1]) + SEED], [int(shift[0])]))
                number += 1
                continue
            for chain in chain_matches(ours.tolist(), there[a:b].tolist()):
                p, s = ours[chain], shift[chain]
                edge = np.flatnonzero(np.diff(s)) + 1
                begins, ends = p[np.concatenate([[0], edge])], p[np.concatenate([edge - 1, [-1]])] + SEED
                rows.append((doc, int(source[a]), number, begins.tolist(), ends.tolist(), s[np.concatenate([[0], edge])].tolist()))
                number += 1
        if len(rows) >= 1000:
            yield _chain_batch(rows)
            rows = []
    if rows:
        yield _chain_batch(rows)


def _chain_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int32())] * 3)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "source_id", "chain", "begins", "ends", "shifts"])


def _cut(batches):
    """Hashes of the words from ``low`` to ``high`` of the text that comes before the rows that ask for them."""
    names = ["doc_id", "source_id", "chain", "theirs", "begins", "ends", "shifts"]
    held = np.zeros(0, np.uint32)
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            known = np.concatenate([held, words.hashes.astype(np.uint32)])
            asks = part.column("text").is_null().to_numpy(zero_copy_only=False)
            last = np.maximum.accumulate(np.where(asks, -1, np.arange(len(asks))))
            begin = np.where(last < 0, 0, len(held) + words.first[last])
            end = np.where(last < 0, len(held), len(held) + words.first[last + 1])
            held = known[begin[-1]:end[-1]].copy()
            if not asks.any():
                continue
            rows = part.filter(pa.array(asks))
            begin, end = begin[asks], end[asks]
            low = np.maximum(rows.column("low").to_numpy(), 0)
            high = np.minimum(begin + rows.column("high").to_numpy(), end)
            runs = [known[a:b].tobytes() for a, b in zip((begin + low).tolist(), high.tolist())]
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(low, pa.int32()), pa.array(runs, pa.binary())], [*names, "low", "run"])


def _reach(equal: np.ndarray) -> int:
    """How far a part goes on over words that are equal or not."""
    if not len(equal):
        return 0
    total = np.cumsum(np.where(equal, 1, -MISMATCH_PRICE))
    best = int(np.argmax(total))
    return best + 1 if total[best] > 0 else 0


def align_chain(ours: np.ndarray, theirs: np.ndarray, begins, ends, shifts) -> tuple[int, np.ndarray]:
    """Where a chain's part begins in our text, and which of its words equal the source's.

    Along each run of equal shift the words are compared one by one; where the
    shift changes, the words in between count as different unless they equal
    those at either shift.
    """

    def equal(a: int, b: int, shift: int) -> np.ndarray:
        same = np.zeros(max(b - a, 0), bool)
        low, high = max(a, -shift), min(b, len(theirs) - shift)
        if low < high:
            same[low - a:high - a] = ours[low:high] == theirs[low + shift:high + shift]
        return same

    before, after = equal(0, begins[0], shifts[0]), equal(ends[-1], len(ours), shifts[-1])
    begin = begins[0] - _reach(before[::-1])
    parts = [before[begin:], equal(begins[0], ends[0], shifts[0])]
    for k in range(1, len(begins)):
        a, b = ends[k - 1], begins[k]
        if a < b:
            parts.append(equal(a, b, shifts[k - 1]) | equal(a, b, shifts[k]))
        parts.append(equal(max(a, b), ends[k], shifts[k]))
    return begin, np.concatenate([*parts, after[:_reach(after)]])


def alike_stretches(equal: np.ndarray, min_words: int, likeness: float) -> list[tuple[int, int]]:
    """Longest stretches of at least ``min_words`` words of which ``likeness`` are equal, the outer ones among them."""
    found, open_ = [], [(0, len(equal))]
    while open_:
        a, b = open_.pop()
        if b - a < min_words or not equal[a:b].any():
            continue
        places = np.flatnonzero(equal[a:b])
        # The share from place i to place j is high enough if the sum behind j is no lower than the one before i.
        before = np.arange(len(places)) - likeness * places
        lowest = np.minimum.accumulate(before)
        begin = np.searchsorted(-lowest, -(before + 1 - likeness) - 1e-9)
        sizes = places + 1 - places[begin]
        best = int(np.argmax(sizes))
        if sizes[best] >= min_words:
            low, high = a + int(places[begin[best]]), a + int(places[best]) + 1
            found.append((low, high))
            open_ += [(a, low), (high, b)]
    return sorted(found)


def _passages(min_words: int, likeness: float):
    def run(batches):
        for group in _groups(batches, ["doc_id"]):
            rows, parts = group.to_pylist(), []
            for mine, source in zip(rows[::2], rows[1::2]):
                low, off = mine["low"], mine["low"] - source["low"]
                begin, equal = align_chain(
                    np.frombuffer(mine["run"], np.uint32), np.frombuffer(source["run"], np.uint32), [b - low for b in mine["begins"]],
                    [e - low for e in mine["ends"]], [s + off for s in mine["shifts"]])
                parts.append((begin + low, begin + low + len(equal), mine["source_id"], equal))
            parts.sort(key=lambda p: p[:3])
            found, at = [], 0
            while at < len(parts):
                begin, end, to = parts[at][0], parts[at][1], at + 1
                # Words between two parts count as different; they may cost less than a seed earns.
                while to < len(parts) and (parts[to][0] - end) * MISMATCH_PRICE < SEED:
                    end, to = max(end, parts[to][1]), to + 1
                if end - begin >= min_words:
                    same = np.zeros(end - begin, bool)
                    for a, b, _, equal in parts[at:to]:
                        same[a - begin:b - begin] |= equal
                    for a, b in alike_stretches(same, min_words, likeness):
                        found.append((begin + a, begin + b, sorted({p[2] for p in parts[at:to] if p[0] < begin + b and p[1] > begin + a})))
                at = to
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[0]["doc_id"]] * len(found), pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*found), (pa.int32(), pa.int32(), pa.list_(pa.int64()))))],
                    ["doc_id", "first_word", "end_word", "source_ids"])

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, likeness: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with earlier ones.

    Earlier means a smaller doc_id, so the first document with a passage keeps
    it and is named in ``source_ids``; a passage whose parts first stand in
    several documents names them all.  Case and punctuation do not count.  At
    least ``likeness`` of a passage's words equal the sources'.  Overlapping or
    adjoining passages are one.  Repeats within one document are not reported,
    nor are rows with a null text or doc_id.  Returns doc_id, ``first_word`` and
    ``end_word`` (from 0, end excluded) and source_ids.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    seeds = texts.mapInArrow(_seeds, "seed bigint, doc_id bigint, at int")
    matches = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "at").mapInArrow(_matches, "doc_id bigint, source_id bigint, at int, source_at int")
    kinds = "doc_id bigint, source_id bigint, chain int, {}begins array<int>, ends array<int>, shifts array<int>"
    chains = saved(matches.repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "at", "source_at").mapInArrow(_chains, kinds.format("")), "passage-chains")
    low, high, none = F.col("begins")[0], F.element_at("ends", -1), F.lit(None).cast("array<int>")
    ours = chains.select("*", F.lit(False).alias("theirs"), F.col("doc_id").alias("text_id"), (low - MARGIN).alias("low"), (high + MARGIN).alias("high"))
    theirs = chains.select(
        "doc_id", "source_id", "chain", none.alias("begins"), none.alias("ends"), none.alias("shifts"), F.lit(True).alias("theirs"), F.col("source_id").alias("text_id"),
        (low + F.col("shifts")[0] - MARGIN).alias("low"), (high + F.element_at("shifts", -1) + MARGIN).alias("high"))
    asked = ours.union(theirs).unionByName(texts.withColumnRenamed("doc_id", "text_id"), allowMissingColumns=True)
    runs = asked.repartition("text_id").sortWithinPartitions("text_id", F.desc_nulls_last("text")).mapInArrow(
        _cut, kinds.format("theirs boolean, ") + ", low int, run binary")
    return runs.repartition("doc_id").sortWithinPartitions("doc_id", "chain", "theirs").mapInArrow(
        _passages(min_words, likeness), "doc_id bigint, first_word int, end_word int, source_ids array<bigint>")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Rows of ``docs`` with the passages cut out of their texts; a text that is nothing else becomes empty.

    What stands between two words goes with the word before it.
    """
    spans = passages.groupBy(F.col("doc_id").alias("__doc")).agg(F.array_sort(F.collect_list(F.struct("first_word", "end_word"))).alias("__spans"))
    joined = docs.join(spans, docs["doc_id"] == F.col("__doc"), "left").drop("__doc")
    names = docs.columns

    def run(batches):
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("__spans").to_pylist()
            for i in (i for i, s in enumerate(spans) if s):
                words = split_words(pa.array([texts[i]]))
                raw, rest, at = texts[i].encode(), [], 0
                for span in spans[i]:
                    rest.append(raw[at:words.start[span["first_word"]]])
                    at = words.start[span["end_word"]] if span["end_word"] < len(words.start) else len(raw)
                texts[i] = b"".join([*rest, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    return joined.mapInArrow(run, docs.schema)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of over 50 words that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"), MIN_WORDS + 1)
