"""The grammar of abuse: composed transducers, clauses, and accuracy on texts kept out of the fit."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import toxicity
from tabrisk.llm.words import split_words, stem_hashes


def kinds(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, clauses string")
    found = toxicity.toxic_clauses(docs, toxicity.Lexicon.build({}))
    return {r.doc_id: (r.n_words, [(c.kind, (texts[r.doc_id] or "").encode()[c.begin:c.end].decode()) for c in r.clauses]) for r in found.collect()}


def test_clauses_are_judged_as_a_whole(spark):
    """Made-up sentences, one for each thing that a clause may do."""
    cases = [
        ("You are an idiot. The weather is fine.", 8, [("insult, aimed", "You are an idiot")]),
        ("What trash", 2, [("insult", "trash")]),
        ("idiot, that is what you are", 6, [("insult, aimed", "idiot, that is what you")]),
        ("You are not stupid", 4, [("excused, aimed", "You are not stupid")]),
        ("not stupid, idiot", 3, [("insult", "not stupid, idiot")]),
        ("She said the clown is a moron", 7, [("excused, aimed", "She said the clown is a moron")]),
        ("I will kill you! Kein Trottel? Nice day.", 8, [("threat, aimed", "kill you"), ("excused", "Kein Trottel")]),
        ("not. idiot", 2, [("insult", "idiot")]),
        ("a clean text, you see", 5, []), ("", 0, []), (None, 0, []), ("?!", 0, []),
        ("idiot " * 3000, 3000, [("insult", ("idiot " * 3000).strip())]),
    ]
    got = kinds(spark, [text for text, _, _ in cases])
    assert got == {i: (n, found) for i, (_, n, found) in enumerate(cases)}


def test_stems_are_beginnings_of_longer_words():
    texts = pa.array([None, "Stupidity stupid", "éclair"])
    words = split_words(texts)
    (at, hashes), = stem_hashes(texts, words, (6,))
    assert at.tolist() == [0, 2]
    other = pa.array(["stupider"])
    assert next(stem_hashes(other, split_words(other), (6,)))[1].tolist() == hashes[:1].tolist()
    assert hashes[0] != words.hashes[1]


def test_unseen_texts_of_a_made_up_language_are_scored(spark):
    """Insults of a made-up language are learned from labels, inflected forms included."""
    rng = random.Random(1)

    def text(bad):
        words = [f"{rng.choice('bdgk')}{rng.choice('aeiou')}{rng.randrange(99)}" for _ in range(rng.randrange(30, 400))]
        for _ in range(len(words) // 20 if bad else 0):
            words[rng.randrange(len(words))] = "zwurgel" + rng.choice(["ta", "no", "mi", "ruk", "os"])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(600, None, 1), (601, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs.where("doc_id % 2 = 0").select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (None, 1), (3, 7)], "a long, b int")))
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    unseen = [(r.score >= 0.5) == r.toxic for r in scores if r.doc_id % 2 and r.doc_id < 600]
    assert sum(unseen) >= 0.97 * len(unseen)


@pytest.mark.parametrize("labels", ["false", "toxic = 0"])
def test_listed_words_decide_without_labels(spark, labels):
    docs = spark.createDataFrame([(1, "You idiot. You moron. You worthless trash.", 1), (2, "A clean text.", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs.where(labels))
    assert [r.score > 0.5 for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [True, False]
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_every_document_of_a_folder_is_scored(spark, small_dir):
    got = toxicity.score_document_toxicity(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert got.columns == ["doc_id", "held_out", "score", "predicted"] and got.count() == docs.count()
    assert got.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)).isEmpty()
    assert got.where("predicted != int(score >= 0.5)").isEmpty()
