"""Monitoring queries without an exact statement: bounds against the exact computation."""

import os

from tabrisk.plans import monitoring
from tests.oracle import duck


def test_binned_auc_within_bounds(spark, small_dir):
    binned = {(r.model_version, r.month): r for r in monitoring.roc_auc_binned(spark, small_dir).collect()}
    exact = {(r.model_version, r.month): r for r in monitoring.monthly_model_monitoring(spark, small_dir).collect()}
    con = duck(small_dir)
    with open(os.path.join(os.path.dirname(monitoring.__file__), "roc_auc_exact.sql")) as f:
        eval_cte = f.read().split(", pairs AS (")[0]
    shared = dict(((v, m), n) for v, m, n in con.execute(eval_cte + """
        , b AS (SELECT model_version, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
                       least(floor(probability * 1000), 999) AS bin, label FROM e)
        SELECT model_version, month, sum(pos * neg) FROM (
          SELECT model_version, month, bin, sum(label) AS pos, sum(1 - label) AS neg FROM b GROUP BY ALL)
        GROUP BY ALL""").fetchall())
    assert binned
    for key, r in binned.items():
        e = exact[key]
        assert r.positives + r.negatives == e.scores and r.positives == e.positives
        bound = 0.5 * shared[key] / (r.positives * r.negatives)
        assert abs(r.roc_auc - e.roc_auc) <= min(bound, 0.005) + 1e-12


def test_score_stability_is_non_negative(spark, small_dir):
    rows = monitoring.score_stability(spark, small_dir).collect()
    assert rows and all(r.psi >= 0 for r in rows)


def test_tradeoff_and_auc_with_most_scores_near_zero(spark, tmp_path):
    """Running totals are exact when nearly all scores crowd together."""
    import numpy as np

    from tabrisk.operators.ordering import exact_auc, running_totals

    rng = np.random.default_rng(5)
    scores = np.where(rng.random(4000) < 0.95, rng.random(4000) * 1e-3, rng.random(4000))
    labels = (rng.random(4000) < 0.08 + scores / 2).astype(int)
    df = spark.createDataFrame([("a", float(s), int(y)) for s, y in zip(scores, labels)], "g string, p double, label int")
    expected = np.mean([(s > scores[labels == 0]).mean() for s in scores[labels == 1]])
    assert abs(exact_auc(df, ["g"], "p", "label").first().roc_auc - expected) < 1e-12
    totals = running_totals(df, ["g"], "p", ["label"]).orderBy("p").collect()
    assert [r.before_label for r in totals] == [0, *np.cumsum(labels[np.argsort(scores)])[:-1]]
