"""The corpus pipeline from documents to packed sequences."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        first = stage(spark, first, small_dir)
        assert first.columns == docs.columns
    assert {r.doc_id for r in first.select("doc_id").collect()} <= ids
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("length > 2048 or offset + length > 2048").isEmpty() and packed.count() > 0


def test_stages_on_null_and_reused_ids(spark):
    """Made-up texts: repeated rows, one id for two texts, and documents without an id."""
    rng = random.Random(5)
    first, second, third = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(90)) for _ in range(3))
    rows = [(1, first, "en", "s", 1), (1, first, "en", "s", 1), (1, second, "en", "s", 1), (None, third, None, None, None), (None, None, None, None, None),
            (2, first.upper(), "en", "s", 1), (3, "", "de", "", 0), (4, f"start {third} end", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.count() == 6
    one = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    texts = [r.text.lower() for r in one.collect() if r.text]
    assert sorted(t for t in texts if t in (first, second)) == sorted([first, second]) and len(texts) == 3 and one.count() == 5
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("text is null or doc_id is null or doc_id in (3, 4)"), "")
    assert " ".join(r.text for r in cut.collect()).count(third) == 1
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs.where("doc_id is null"), "")
    assert [r.text for r in mixed.collect()] == [third]
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == len(rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
