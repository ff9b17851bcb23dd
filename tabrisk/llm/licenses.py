"""Licence notices inside documents, changed wording included.

The winnowed fingerprints of all templates form an inverted index.  A
document that holds one is aligned with the template around that place, in a
band that allows for words added or left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm.license_templates import NAMES, TEMPLATES
from tabrisk.llm.words import shingle_hashes, slices, split_words, winnow
from tabrisk.session import read_table

FINGERPRINT = 3
WINDOW = 3
# Words that a notice may have more or fewer than its template before any word that both have.
BAND = 12
COVERAGE = 0.8


@dataclass
class TemplateIndex:
    """Templates as word hashes, and the places of their fingerprints, sorted by fingerprint.

    ``needed`` are the words of each template that name its licence.
    """

    names: list[str]
    words: list[np.ndarray]
    needed: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, templates: dict[str, list[str]]) -> TemplateIndex:
        pairs = [(name, text) for name, texts in templates.items() for text in texts]
        words = split_words(pa.array([text for _, text in pairs], pa.string()))
        hashes, first = shingle_hashes(words, FINGERPRINT)
        at = winnow(hashes, first, WINDOW)
        at = at[np.argsort(hashes[at], kind="stable")]
        template = np.searchsorted(first, at, "right") - 1
        each = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        naming = [split_words(pa.array([NAMES.get(name, "")])).hashes for name, _ in pairs]
        return cls([name for name, _ in pairs], each, [np.intersect1d(n, w) for n, w in zip(naming, each)],
                   hashes[at], template, at - first[template])


def align_in_band(template: np.ndarray, text: np.ndarray, begin: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words found in order in the text near ``begin``, and the shortest span that has them.

    Word ``i`` of the template is looked for at ``begin + i``, give or take
    ``band`` words.  Returns the number of words, and begin and end of the span.
    """
    columns = np.arange(-band, band + 1)
    # A cell holds the number of words found and, below it, where the first was; later is better.
    unit = np.int64(1) << 40
    cells = np.maximum(begin + columns, 0).astype(np.int64)
    for i, word in enumerate(template):
        at = begin + i + columns
        inside = (at >= 0) & (at < len(text))
        equal = inside & (text[np.clip(at, 0, len(text) - 1)] == word)
        fresh = np.maximum(at, 0)
        taken = np.where(equal, np.where(cells < unit, fresh, cells) + unit, np.where(cells < unit, fresh + 1, cells))
        skipped = np.concatenate([cells[1:], [0]])
        cells = np.maximum.accumulate(np.maximum(taken, skipped))
    best = int(cells.max())
    end = begin + len(template) - 1 + int(columns[np.argmax(cells == best)])
    return best >> 40, best & (int(unit) - 1), min(end + 1, len(text))


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Licence notices in every row's whole ``text``.

    A notice covers at least ``coverage`` of a template's words, in order, and
    has all those that name the licence.
    Case and punctuation do not count.  Where notices overlap, the one with
    more words found stays.  A null text has none.  Returns one row per notice:
    doc_id, license, coverage, matched_words, and ``start`` and ``end`` in
    bytes of the UTF-8 text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateIndex.build(TEMPLATES if templates is None else templates))
    names = ["doc_id", "license", "coverage", "matched_words", "start", "end"]
    kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64()]

    def run(batches):
        index = shared.value
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes, first = shingle_hashes(words, FINGERPRINT)
                low = np.searchsorted(index.prints, hashes)
                hits = np.flatnonzero(index.prints[np.minimum(low, len(index.prints) - 1)] == hashes) if len(index.prints) else []
                tried, found = set(), {}
                for hit in hits:
                    text = int(np.searchsorted(first, hit, "right")) - 1
                    a, b = words.first[text], words.first[text + 1]
                    for k in range(low[hit], int(np.searchsorted(index.prints, hashes[hit], "right"))):
                        t, begin = index.template[k], int(hit - first[text] - index.place[k])
                        if (text, t, begin) in tried:
                            continue
                        tried.add((text, t, begin))
                        size = len(index.words[t])
                        score, start, end = align_in_band(index.words[t], words.hashes[a:b], begin)
                        if score >= coverage * size and np.isin(index.needed[t], words.hashes[a + start:a + end]).all():
                            found.setdefault(text, []).append((-score, -score / size, start, end, index.names[t]))
                rows = []
                for text, notices in found.items():
                    kept = []
                    for notice in sorted(notices):
                        if all(notice[3] <= k[2] or notice[2] >= k[3] for k in kept):
                            kept.append(notice)
                    doc, at = part.column("doc_id")[text].as_py(), words.first[text]
                    rows += [(doc, name, -share, -score, int(words.start[at + a]), int(words.end[at + b - 1])) for score, share, a, b, name in sorted(kept, key=lambda n: n[2])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, license string, coverage double, matched_words int, start bigint, end bigint")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, to keep text out of training that its licence forbids."""
    return find_licenses(read_table(spark, data_dir, "documents"))
