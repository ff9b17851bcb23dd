"""Packing tokenized documents into training sequences of a fixed length.

Documents are dealt to groups of bounded size.  Within a group every piece
first goes to the fullest sequence that still takes it, the longest piece
first; a local search then moves pieces, exchanges one for one or two for
one between underfull sequences, always raising the sum of squared fills,
until the emptiest sequences dissolve.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.words import slices
from tabrisk.session import read_table

LENGTH = 2048
# Most pieces packed together by one task, on average.
GROUP = 50_000
# Underfull bins among which all pairs are tried at once; keeps a round's effort in proportion to the bins.
SEARCH_BINS = 256
END = "<|endoftext|>"
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_encoder(ranks: bytes):
    """Encoder of texts to token ids from a file of byte-pair ranks.

    The end-of-text string inside a text becomes its own token, the one after
    the last rank, as the vocabulary's tokenizer file prescribes.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    library = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END: len(merges)})
    return lambda text: library.encode(text, allowed_special={END}) if END in text else library.encode_ordinary(text)


def best_fit(sizes: list[int], length: int = LENGTH) -> list[list[int]]:
    """Put each piece, in order, into the fullest bin with room; returns the pieces of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0
    for i, size in enumerate(sizes):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = length, len(bins)
            bins.append([i])
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def _improve(donor: list[int], taker: list[int], sizes: list[int], room: int) -> bool:
    """Raise the fuller bin's fill by the best single exchange with the emptier one, if any does.

    A move, an exchange of one for one and one of two for one are tried; each
    shifts weight to the fuller bin, so the sum of squared fills rises.
    """
    ours = sorted((sizes[i], i) for i in donor)
    best = (0, (), ())
    at = bisect_right(ours, (room, len(sizes)))
    if at:
        best = (ours[at - 1][0], (ours[at - 1][1],), ())
    for j in taker if best[0] < room else ():
        at = bisect_right(ours, (room + sizes[j], len(sizes)))
        if at and ours[at - 1][0] - sizes[j] > best[0]:
            best = (ours[at - 1][0] - sizes[j], (ours[at - 1][1],), (j,))
        low, high = 0, len(ours) - 1
        while low < high:
            gain = ours[low][0] + ours[high][0] - sizes[j]
            if gain > room:
                high -= 1
                continue
            if gain > best[0]:
                best = (gain, (ours[low][1], ours[high][1]), (j,))
            low += 1
    for i in best[1]:
        donor.remove(i)
        taker.append(i)
    for j in best[2]:
        taker.remove(j)
        donor.append(j)
    return best[0] > 0


def _settle(bins: list[list[int]], sizes: list[int], length: int) -> bool:
    """Exchange pieces between the bins, in place, until no pair gains; tells if any did.

    The emptiest bin gives first, to the fullest.  A pair is tried again only
    after one of the two has changed.
    """
    fill = [sum(sizes[i] for i in b) for b in bins]
    order = sorted((f, k) for k, f in enumerate(fill))
    changed, tried, clock, at = [1] * len(bins), [0] * len(bins), 1, 0
    while at < len(order):
        d = order[at][1]
        since, tried[d] = tried[d] if changed[d] <= tried[d] else 0, clock
        for _, t in reversed(order[at + 1:]):
            if changed[t] > since and fill[t] < length and _improve(bins[d], bins[t], sizes, length - fill[t]):
                clock += 1
                for k in (d, t):
                    order.remove((fill[k], k))
                    fill[k], changed[k] = sum(sizes[i] for i in bins[k]), clock
                    if bins[k]:
                        insort(order, (fill[k], k))
                at = -1
                break
        at += 1
    return clock > 1


def local_search(bins: list[list[int]], sizes: list[int], length: int = LENGTH) -> list[list[int]]:
    """Empty underfull bins by exchanges until none helps or no fewer bins could hold the pieces.

    Many bins are searched in blocks.  By turns a block has bins of every fill
    or those of similar fill, so what blocks leave over meets; the search ends
    when neither way finds an exchange.
    """
    fill = lambda b: sum(sizes[i] for i in b)
    done, left, idle, mixed = [], bins, 0, True
    while idle < 2:
        done += [b for b in left if fill(b) == length]
        left = sorted((b for b in left if b and fill(b) < length), key=lambda b: (fill(b), b))
        if len(left) <= -(-sum(map(fill, left)) // length):
            break
        n = -(-len(left) // SEARCH_BINS)
        blocks = [left[k::n] for k in range(n)] if mixed else [left[k:k + SEARCH_BINS] for k in range(0, len(left), SEARCH_BINS)]
        idle = 0 if any([_settle(block, sizes, length) for block in blocks]) else idle + 1
        mixed = not mixed
    return done + [b for b in left if b]


def pack(sizes: list[int], length: int = LENGTH) -> list[list[int]]:
    """Bins of piece numbers, none over ``length``; every piece is in one."""
    return local_search(best_fit(sizes, length), sizes, length)


def pack_documents(docs: DataFrame, ranks_path: str, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Tokenize every ``text``, end it with id 0 and pack all into sequences of up to ``length`` ids.

    A null text counts as empty, so it is packed as its end token alone.  Only
    documents longer than ``length`` are cut; their first piece takes what the
    full ones leave.  Returns per piece doc_id, piece, start, length, ids_crc32
    (of the ids as little-endian 32-bit integers), sequence_id and offset.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        encode = byte_encoder(ranks.value)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array(array("I", encode(text or "") + [0]), "<u4")
                    first = len(ids) % length or length
                    starts = [0, *range(first, len(ids), length)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    def place(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        pieces = pa.Table.from_batches(held)
        sizes = pieces.column("length").to_pylist()
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        base = TaskContext.get().partitionId() << 32
        for k, members in enumerate(pack(sizes, length)):
            sequence[members] = base + k
            offset[members] = np.cumsum([0, *(sizes[i] for i in members[:-1])])
        yield from pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    # A token has a byte at least, so this is no fewer than the pieces.
    most = docs.agg(F.sum(1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / length))).first()[0] or 0
    groups = max(1, -(-most // group))
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece")).sortWithinPartitions("length", "doc_id", "piece", ascending=[False, True, True])
    return dealt.mapInArrow(place, schema + ", sequence_id bigint, offset bigint")


def pack_all_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens that hold every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
