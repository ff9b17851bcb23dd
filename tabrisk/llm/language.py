"""Language identification by prediction by partial matching.

Every language gets a tree of byte contexts of up to three bytes with the
counts of the bytes that followed them.  The tree gives each byte of a text
a code length: the longest known context predicts the byte, or pays an
escape and asks the next shorter one.  The counts are frozen after the fit,
so code lengths are table entries and a text's length is their exact sum.
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.words import slices
from tabrisk.session import collect_bounded, read_table

# About how many labelled documents each language's statistics are counted from.
FIT_DOCUMENTS = 600
# Languages whose contexts share one set of tables.
TOGETHER = 16
# Bytes scored at once, of however long texts; each takes some fifty bytes of memory.
WINDOW = 200_000
UNKNOWN = "und"


def _codes(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of lower-cased texts, each after three zeros, and where each text begins."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    texts = pc.binary_join_element_wise(pa.scalar("\0\0\0", pa.large_string()), lower, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return classes[data], offsets - offsets[0]


def _count_grams(batches):
    """Counts of each language's runs of four bytes."""
    for batch in batches:
        for part in slices(batch):
            langs = part.column("lang").to_pylist()
            data, first = _codes(part.column("text"), np.arange(256, dtype=np.uint32))
            gram = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
            for lang in sorted(set(langs)):
                own = np.concatenate([gram[first[i]:first[i + 1] - 3] for i, x in enumerate(langs) if x == lang])
                keys, n = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(keys), "gram": keys.astype(np.int64), "n": n.astype(np.int64)})


def _shares(counts: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of each continuation in its context, 0 if never seen, and each context's share for escapes."""
    total, distinct = np.bincount(context, counts, contexts), np.bincount(context, counts > 0, contexts)
    whole = np.maximum(total + distinct, 1)
    return counts / whole[context], np.where(total > 0, distinct / whole, 1.0)


@dataclass
class ContextTrees:
    """Frozen code lengths, in bits, of the next byte in each of a few languages.

    ``classes`` numbers the bytes seen.  ``three`` holds the row of each known
    run of three in ``long`` (its last byte after the two before) and in
    ``escape`` (leaving it as a context); the last row of both is for runs
    never seen.  ``four`` are the known runs of four, as row times ``size``
    plus last byte, and ``longest`` their code lengths.
    """

    langs: list[str]
    classes: np.ndarray
    three: np.ndarray
    long: np.ndarray
    escape: np.ndarray
    four: np.ndarray
    longest: np.ndarray
    two: np.ndarray
    leave_two: np.ndarray

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> ContextTrees:
        """Build the tables from columns lang, gram (four bytes as an integer) and n."""
        langs = sorted(counts["lang"].unique())
        grams, which = np.unique(counts["gram"].to_numpy(), return_inverse=True)
        parts = [(grams >> s) & 255 for s in (24, 16, 8, 0)]
        seen = np.unique(np.concatenate([*parts, [0]]))
        classes = np.full(256, len(seen), np.uint16)
        classes[seen] = np.arange(len(seen))
        size = len(seen) + 1
        a, b, c, d = (classes[p].astype(np.int64) for p in parts)
        before, after = (a * size + b) * size + c, (b * size + c) * size + d
        runs = np.union1d(before, after)
        three = np.full(size**3, len(runs), np.int32)
        three[runs] = np.arange(len(runs))
        before, after = three[before].astype(np.int64), three[after].astype(np.int64)
        pair, last = runs // size, runs % size**2
        long, escape = np.zeros((2, len(runs) + 1, len(langs)), np.float32)
        longest, two, leave_two = np.empty((len(grams), len(langs)), np.float32), *np.empty((2, size**2, len(langs)), np.float32)
        cells = np.arange(size**2)
        for k, lang in enumerate(langs):
            own = (counts["lang"] == lang).to_numpy()
            n = np.bincount(which[own], counts["n"].to_numpy()[own], len(grams))
            share, leave = _shares(np.bincount(d, n, size), np.zeros(size, np.int64), 1)
            chance = np.where(share > 0, share, leave[0] / 256)
            share, leave = _shares(np.bincount(c * size + d, n, size**2), cells // size, size)
            chance = np.where(share > 0, share, leave[cells // size] * chance[cells % size])
            two[:, k] = -np.log2(chance)
            share, leave = _shares(np.bincount(after, n, len(runs)), pair, size**2)
            leave_two[:, k] = -np.log2(leave)
            chance = np.where(share > 0, share, leave[pair] * chance[last])
            long[:-1, k] = -np.log2(chance)
            share, leave = _shares(n, before, len(runs))
            escape[:-1, k] = -np.log2(leave)
            longest[:, k] = -np.log2(np.where(share > 0, share, leave[before] * chance[after]))
        four = before * size + d
        order = np.argsort(four)
        return cls(langs, classes, three, long, escape, four[order], longest[order], two, leave_two)

    def costs(self, data: np.ndarray) -> np.ndarray:
        """Code length of every byte after the first three, in each language."""
        data, size = data.astype(np.int32), round(len(self.two) ** 0.5)
        pair = data[:-1] * size + data[1:]
        run = self.three[pair[:-1] * size + data[2:]]
        before, after = run[:-1], run[1:]
        key = before.astype(np.int64) * size + data[3:]
        at = np.minimum(np.searchsorted(self.four, key), len(self.four) - 1)
        cost = self.longest[at]
        new = np.flatnonzero(self.four[at] != key)
        cost[new] = self.escape[before[new]] + self.long[after[new]]
        # Runs of three that no language has: leave the pair before as well.
        new = new[after[new] == len(self.long) - 1]
        cost[new] += self.leave_two[pair[1:-1][new]] + self.two[pair[2:][new]]
        return cost

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in each language."""
        data, first = _codes(texts, self.classes)
        sums = np.zeros((len(texts), len(self.langs)))
        for low in range(0, len(data) - 3, WINDOW):
            cost = self.costs(data[low:low + WINDOW + 3])
            begin, end = np.clip(first[:-1] - low, 0, len(cost)), np.clip(first[1:] - 3 - low, 0, len(cost))
            some = np.flatnonzero(begin < end)
            if len(some):
                cost = np.concatenate([cost, np.zeros((1, len(self.langs)), np.float32)])
                sums[some] += np.add.reduceat(cost, np.column_stack([begin[some], end[some]]).ravel(), axis=0, dtype=np.float64)[::2]
        return sums


@dataclass
class LanguageModel:
    """Context trees of all languages, some languages to a set of tables."""

    trees: list[ContextTrees]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, together: int = TOGETHER) -> LanguageModel:
        langs = sorted(counts["lang"].unique())
        return cls([ContextTrees.from_counts(counts[counts["lang"].isin(langs[i:i + together])]) for i in range(0, len(langs), together)])

    @property
    def langs(self) -> list[str]:
        return [lang for trees in self.trees for lang in trees.langs]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in each language."""
        return np.hstack([trees.bits(texts) for trees in self.trees])


def fit_language_model(docs: DataFrame, eligible: Column, fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Count each language's contexts over about ``fit_documents`` of its documents, or all if it has fewer.

    ``docs`` has doc_id, text and lang; ``eligible`` says which rows may be
    learned from.  Rows with a null text or lang never are.  A hash of doc_id
    chooses, so reruns agree and nothing is ranked.  Only counts reach the
    driver.  Without any such row the model knows no language.
    """
    known = docs.where(eligible & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = collect_bounded(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), what="languages")
    part = F.broadcast(docs.sparkSession.createDataFrame([(r.lang, fit_documents / r.n) for r in sizes], "lang string, part double"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    grams = (known.select("lang", "doc_id", "text").join(part, "lang").where(chance < F.col("part")).select("lang", "text")
             .mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    return LanguageModel.from_counts(grams.toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row's whole ``text``.

    Returns the other columns of ``docs`` (those named like a result are
    replaced), ``lang_pred`` (``und``
    when the text is null or has no letter), ``score`` (0 to 1, the winner's
    share of the likelihood under equal priors) and ``bits_per_byte`` under
    the winner.  Equal code lengths go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [f for f in docs.schema if f.name not in ("text", "lang_pred", "score", "bits_per_byte")]

    def run(batches):
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                letter = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                n = len(texts)
                best, share, rate = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n)
                if model.langs:
                    bits = model.bits(texts)
                    low = bits.min(axis=1)
                    best = np.where(letter, np.array(model.langs, object)[bits.argmin(axis=1)], UNKNOWN)
                    share = np.where(letter, 1 / np.exp2(np.maximum(low[:, None] - bits, -1000)).sum(axis=1), 0.0)
                    size = pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False)
                    rate = low / np.maximum(size, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), pa.array(best, pa.string()), pa.array(share), pa.array(rate)],
                    [*(f.name for f in others), "lang_pred", "score", "bits_per_byte"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.select(*(f"`{f.name}`" for f in others), "text").mapInArrow(
        run, fields + "lang_pred string, score double, bits_per_byte double")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs, ~held_out)
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
