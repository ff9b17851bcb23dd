"""Vector search and near-duplicate vectors against brute force; URL rules and model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import url_filter, vector_duplicates, vector_search
from tabrisk.llm.blocks import connected_components


@pytest.mark.parametrize("block", [4096, 40])
def test_search_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (400, 4))
    points[100:250] = points[100]
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(points)] + [(400, None), (450, [1, None, 2, 3]), (None, [9, 9, 9, 9]), (500, [2])]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, pivots=12)
    answers = {}
    for r in got.orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append((r.vec_id, r.score))
    points = np.vstack([points, [[2, 0, 0, 0]]])
    ids = np.array([*range(400), 500])
    for q in np.flatnonzero(ids % 50 == 0):
        scores = points @ points[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert answers.pop(ids[q]) == [(ids[i], scores[i]) for i in best]
    assert not answers


def test_search_with_few_or_no_rows(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_inner_products(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert vector_search.top_inner_products(rows.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("block", [4096, 30])
def test_duplicate_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(0, 40, 500)] + rng.normal(size=(500, 16)) * rng.choice([0, 0.05, 0.3], 500)[:, None]
    points[3] = points[2] * 5
    labels = [int(x) for x in rng.integers(0, 3, 500)]
    labels[3] = labels[2]
    rows = [(i, [float(np.float32(x)) for x in p], k) for i, (p, k) in enumerate(zip(points, labels))]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] * 16, 1), (504, rows[0][1], None), (505, [], 1), (None, rows[0][1], labels[0])]
    got = {r.vec_id: r for r in vector_duplicates.duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:500]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 500 and [got[i].n_links for i in range(500)] == linked.sum(axis=1).tolist()
    root = np.arange(500)
    for _ in range(500):
        root = np.minimum(root, np.where(linked, root, 500).min(axis=1))
    assert [got[i].component_id for i in range(500)] == root.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(500, 506))


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (102, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 102: 100}


def test_url_rules_and_model(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/#t": ("example.net", "/de/", "net/", "block"),
        "https://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://www.example.com/de/3": ("www.example.com", "/de/3", "example.com/de/", "block"),
        "http://x.org/fr/?q=://net/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://casino-bets.example.com/en/4": ("casino-bets.example.com", "/en/4", None, "block"),
        "http://city-library.example.com/en/4": ("city-library.example.com", "/en/4", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    got = url_filter.judge_urls(urls, url_filter.fit_url_model(url_filter.labelled_urls(spark)))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == cases
    assert url_filter.judge_urls(urls.where("false"), None).count() == 0
