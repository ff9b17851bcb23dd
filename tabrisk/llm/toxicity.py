"""Score texts for abuse with a weighted grammar of clauses.

Small transducers for negation, reported speech, insults, threats and their
targets are composed into one machine.  It reads the telling words of a
clause and ends in a state that says what the clause does: insult or
threaten, somebody or nobody, in earnest or only denied and quoted.  The
weight of an insult is learned from labelled texts, for whole words and for
stems with an ending; so is what each kind of clause says about a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.llm.toxic_words import INSULTS, NEGATIONS, REPORTS, TARGETS, THREATS
from tabrisk.llm.words import Words, slices, split_words, stem_hashes, text_bytes
from tabrisk.session import collect_bounded, read_table

# Labelled texts of each class that are learned from.
FIT_DOCUMENTS = 6000
# Learned words and stems kept, those with the most evidence first.
LEARNED_TERMS = 4096
# Texts of the toxic class that a term must occur in.
LEAST_TEXTS = 3
# Bytes of the stems; a stem counts only where the word goes on.
STEMS = (4, 5, 6, 7, 8, 10)
# Log-odds of a listed word that no labelled text tells more about.
LISTED_WEIGHT = 2.0
CLAUSE_ENDS = b".!?;\n"

NOT, SAID, TARGET, INSULT, THREAT, EXCUSED = range(1, 7)
Machine = dict[tuple[int, int], tuple[int, int]]

# (state, symbol read) -> (next state, symbol written); anything else passes unchanged.
# The next insult or threat after a negation is excused.
NEGATION: Machine = {(0, NOT): (1, NOT), (1, INSULT): (0, EXCUSED), (1, THREAT): (0, EXCUSED)}
# After a word of saying, the rest of the clause is somebody else's.
REPORTED: Machine = {(0, SAID): (1, SAID), (1, INSULT): (1, EXCUSED), (1, THREAT): (1, EXCUSED)}
# States 0 to 3: nothing, excused words only, an insult, a threat.
OFFENCE: Machine = {(0, EXCUSED): (1, EXCUSED)} | {(s, INSULT): (2, INSULT) for s in (0, 1)} | {(s, THREAT): (3, THREAT) for s in (0, 1, 2)}
AIM: Machine = {(0, TARGET): (1, TARGET)}
KINDS = ("excused", "excused, aimed", "insult", "insult, aimed", "threat", "threat, aimed")


def compose(machines: tuple[Machine, ...], sizes: tuple[int, ...]) -> np.ndarray:
    """Next state for each state and symbol of machines that read each other's output.

    A state of the whole has one digit per machine, the last one's lowest.
    """
    table = np.zeros((int(np.prod(sizes)), EXCUSED + 1), np.int64)
    for whole in range(len(table)):
        for read in range(EXCUSED + 1):
            symbol, to = read, []
            for machine, state in zip(machines, np.unravel_index(whole, sizes)):
                state, symbol = machine.get((int(state), symbol), (int(state), symbol))
                to.append(state)
            table[whole, read] = np.ravel_multi_index(to, sizes)
    return table


STEP = compose((NEGATION, REPORTED, OFFENCE, AIM), (2, 2, 4, 2))


@dataclass
class Lexicon:
    """Telling words and stems by their hash, in order, with symbol and weight."""

    hashes: np.ndarray
    symbols: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, learned: dict[int, float]) -> Lexicon:
        """Listed words, and learned ones (hash to weight), which count as insults unless listed otherwise."""
        terms = {h & (2**64 - 1): (INSULT, w) for h, w in learned.items()}
        for symbol, words in ((INSULT, INSULTS), (THREAT, THREATS), (TARGET, TARGETS), (NOT, NEGATIONS), (SAID, REPORTS)):
            for h in split_words(pa.array(words)).hashes.tolist():
                terms[h] = symbol, max(LISTED_WEIGHT, terms.get(h, (0, 0.0))[1])
        hashes = np.array(sorted(terms), np.uint64)
        symbols, weights = zip(*(terms[h] for h in hashes.tolist()))
        return cls(hashes, np.array(symbols), np.array(weights))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash's term, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def read(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbol (0: none) and weight of every word; the heaviest of the word and its stems counts."""
        at = self.find(words.hashes)
        symbols, weights = np.where(at < 0, 0, self.symbols[at]), np.where(at < 0, 0.0, self.weights[at])
        for longer, hashes in stem_hashes(texts, words, STEMS):
            at = self.find(hashes)
            better = np.flatnonzero((at >= 0) & (self.weights[at] > weights[longer]) & np.isin(symbols[longer], (0, INSULT)))
            symbols[longer[better]], weights[longer[better]] = self.symbols[at[better]], self.weights[at[better]]
        return symbols, weights


def _clauses(texts: pa.Array, lexicon: Lexicon):
    """Words, and the clauses that offend: text, kind, weight, and first and last telling word."""
    words = split_words(texts)
    symbols, weights = lexicon.read(texts, words)
    data, offsets = text_bytes(texts)
    owner = words.texts()
    ends = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(CLAUSE_ENDS, np.uint8)))])
    told = np.flatnonzero(symbols)
    place = ends[offsets[owner[told]] + words.start[told]] + owner[told]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    length = np.diff(new, append=len(told))
    offends = symbols[told] >= INSULT
    some = np.add.reduceat(offends, new) > 0 if len(new) else np.zeros(0, bool)
    weight = np.add.reduceat(np.where(offends, weights[told], 0), new)[some] if len(new) else np.zeros(0)
    new, length = new[some], length[some]
    state = np.zeros(len(new), np.int64)
    # All clauses take their next step together, the longest ones last.
    order = np.argsort(-length, kind="stable")
    for step in range(length.max(initial=0)):
        going = order[:np.searchsorted(-length[order], -step)]
        state[going] = STEP[state[going], symbols[told[new[going] + step]]]
    return words, owner[told[new]], state % 8 - 2, weight, told[new], told[new + length - 1]


def toxic_clauses(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find the offending clauses of every row's whole ``text``.

    Returns the other columns of ``docs`` (those named like a result are
    replaced), ``n_words``, ``evidence`` (the clauses' summed weight of each
    of ``KINDS``) and ``clauses``: kind, weight, and begin and end of the
    telling words in bytes.  A null or empty text has none.
    """
    results = ("text", "n_words", "evidence", "clauses")
    others = [f for f in docs.schema if f.name not in results]
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                words, owner, kind, weight, first, last = _clauses(part.column("text"), shared.value)
                evidence = np.bincount(owner * len(KINDS) + kind, weight, n * len(KINDS)).astype(np.float64)
                found = pa.StructArray.from_arrays(
                    [pa.array(np.array(KINDS, object)[kind], pa.string()), pa.array(weight), pa.array(words.start[first]), pa.array(words.end[last])],
                    ["kind", "weight", "begin", "end"])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(np.arange(0, (n + 1) * len(KINDS), len(KINDS), dtype=np.int32), evidence),
                     pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), found)],
                    [*(f.name for f in others), *results[1:]])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.select(*(f"`{f.name}`" for f in others), "text").mapInArrow(
        run, fields + "n_words bigint, evidence array<double>, clauses array<struct<kind:string,weight:double,begin:bigint,end:bigint>>")


def _count_terms(batches):
    """Texts of each class that hold each word and stem."""
    for batch in batches:
        for part in slices(batch):
            texts = part.column("text")
            words = split_words(texts)
            owner, toxic = words.texts(), part.column("toxic").to_numpy()
            for at, hashes in ((np.arange(len(owner)), words.hashes), *stem_hashes(texts, words, STEMS)):
                order = np.lexsort((owner[at], hashes))
                term, text = hashes[order], owner[at][order]
                once = np.ones(len(term), bool)
                once[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
                term, text = term[once], text[once]
                new = np.flatnonzero(np.diff(term, prepend=~term[:1]))
                if len(new):
                    bad = np.add.reduceat(toxic[text].astype(np.int64), new)
                    yield pa.RecordBatch.from_arrays([pa.array(term[new].view(np.int64)), pa.array(bad), pa.array(np.diff(new, append=len(term)) - bad)],
                                                     ["term", "bad", "good"])


@dataclass
class ToxicityModel:
    """A lexicon, and what the evidence of each kind says about a whole text."""

    lexicon: Lexicon
    intercept: float
    coefficients: list[float]


# Without labels, three clauses with a listed insult or threat make a text more likely toxic than not.
UNTRAINED = -3.0, [0.0, 0.0, *[1.6] * 4, *[0.0] * 6]


def _signals() -> Column:
    """Evidence as the classifier takes it: each kind's sum on a log scale, and its share of the words."""
    sums = F.transform("evidence", F.log1p)
    return F.concat(sums, F.transform("evidence", lambda x: F.log1p(100 * x / (F.col("n_words") + 20))))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn from texts with a label.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; others
    are ignored; an id with several labels counts as toxic if one says so).
    Up to ``fit_documents`` texts of each class are used, chosen by a hash of
    doc_id; their weights restore the classes' shares.  Repeated texts count
    once.  Unless both classes occur, the listed words alone decide.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(Lexicon.build({}), *UNTRAINED)
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
              .withColumn("weight", F.lit(n / min(n, fit_documents))) for k, n in sizes.items()]
    # At most twice fit_documents ids, so they fit every executor.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    texts = saved(texts.dropDuplicates(["text", "toxic"]), "labelled-texts")
    n = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        return ToxicityModel(Lexicon.build({}), *UNTRAINED)
    counts = texts.select("text", "toxic").mapInArrow(_count_terms, "term bigint, bad bigint, good bigint").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    rest = n[1] - F.col("bad") + 0.5, n[0] - F.col("good") + 0.5
    # The log-odds less twice their standard error: few texts prove little.
    sure = F.log(bad * rest[1] / (good * rest[0])) - 2 * F.sqrt(1 / bad + 1 / good + 1 / rest[0] + 1 / rest[1])
    terms = counts.where(F.col("bad") >= LEAST_TEXTS).select("term", "bad", sure.alias("weight")).where("weight > 0.5")
    terms = terms.orderBy(F.desc(F.col("weight") * F.col("bad")), "term").limit(LEARNED_TERMS)
    lexicon = Lexicon.build({r.term: r.weight for r in collect_bounded(terms, LEARNED_TERMS, "learned terms")})
    rows = toxic_clauses(texts.select("text", "toxic", "weight"), lexicon)
    rows = saved(rows.select(array_to_vector(_signals()).alias("features"), F.col("toxic").cast("double").alias("label"), "weight"), "toxicity-signals")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    return ToxicityModel(lexicon, fitted.intercept, [float(c) for c in fitted.coefficients])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add to the result of ``toxic_clauses`` the ``score``: how likely the text is labelled toxic, from 0 to 1."""
    found = toxic_clauses(docs, model.lexicon)
    parts = F.zip_with(_signals(), F.array(*map(F.lit, model.coefficients)), lambda x, c: x * c)
    total = F.aggregate(parts, F.lit(model.intercept), lambda a, x: a + x)
    return found.withColumn("score", 1 / (1 + F.exp(-total)))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the four fifths of the labelled ones that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
