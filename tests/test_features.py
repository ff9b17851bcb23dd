"""Fitted preprocessing, selection, splitting and ordering helpers."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabrisk.operators import features as fx
from tabrisk.operators.ordering import exact_auc, ranked_within


def test_median_fill_and_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0), (None, 5.0)], "x double, k double")
    st = {s["column"]: s for s in fx.fit_numeric(df, ["x", "k"])}
    assert st["x"]["fill_value"] == 2.5 and st["x"]["filled"] == 1
    filled = np.array([1, 2, 3, 4, 2.5])
    assert math.isclose(st["x"]["center"], filled.mean()) and math.isclose(st["x"]["spread"], filled.std())
    plain = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert math.isclose(fx.fit_numeric(plain, ["x"])[0]["spread"], 1.118033988749895)
    assert st["k"]["spread"] == 1.0


def test_mode_ties_to_smallest_and_two_level_drop(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    st = fx.fit_categorical(df, ["c"])[0]
    assert st["fill_level"] == "a" and st["filled"] == 1
    assert [lv["level"] for lv in st["levels"]] == ["b"]


def test_unseen_level_encodes_to_zeros(spark):
    train = spark.createDataFrame([("Female",), ("Male",)], "gender string")
    state = {"numeric": [], "categorical": fx.fit_categorical(train, ["gender"])}
    assert fx.encoded_names(state) == ["cat__gender_Male"]
    other = spark.createDataFrame([("Other",)], "gender string")
    assert fx.encode(other, state).first()[0] == 0.0


def test_two_row_preprocessing_example(spark):
    df = spark.createDataFrame([(40, "Male", 24.0), (55, "Female", 31.2)], "age bigint, gender string, bmi double")
    state = fx.fit_preprocessing(df, ["age", "bmi"], ["gender"])
    assert fx.encoded_names(state) == ["num__age", "num__bmi", "cat__gender_Male"]
    import pytest

    rows = [tuple(r) for r in fx.encode(df, state).collect()]
    assert rows == [pytest.approx((-1.0, -1.0, 1.0), abs=1e-12), pytest.approx((1.0, 1.0, 0.0), abs=1e-12)]


def test_bucketed_rank_equals_row_number(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(i, rnd.randint(0, 2), rnd.random()) for i in range(3000)], "id long, g int, v double")
    got = ranked_within(df, ["g"], F.floor(F.col("v") * 4096).cast("int"), [F.col("v"), F.col("id")])
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted((r.id, r.rank) for r in got.collect()) == sorted((r.id, r.rank) for r in want.collect())


def test_exact_auc_counts_ties_half(spark):
    rnd = random.Random(5)
    data = [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9]), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame([(1, p, y) for p, y in data], "g int, probability double, label int")
    got = exact_auc(df, ["g"], "probability", "label").first().roc_auc
    pos = [p for p, y in data if y == 1]
    neg = [p for p, y in data if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(got, want, rel_tol=1e-12)
    same = spark.createDataFrame([(1, 0.3, 1), (1, 0.3, 0), (1, 0.3, 0)], "g int, probability double, label int")
    assert exact_auc(same, ["g"], "probability", "label").first().roc_auc == 0.5
    one = spark.createDataFrame([(1, 0.3, 1)], "g int, probability double, label int")
    assert exact_auc(one, ["g"], "probability", "label").first().roc_auc is None


def test_feature_roles_and_alignment(spark):
    import pytest

    df = spark.createDataFrame([(1, 40, "Male", 1, True)], "record_id long, age bigint, gender string, diabetes int, flag boolean")
    assert fx.infer_feature_columns(df) == (["age"], ["gender", "flag"])
    assert fx.align_input(df, ["gender", "age"], "record_id").columns == ["record_id", "gender", "age"]
    with pytest.raises(ValueError, match="bmi"):
        fx.align_input(df, ["age", "bmi"])


def test_exact_median_matches_numpy(spark):
    from tabrisk.operators.ordering import exact_median

    rnd = random.Random(4)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(1001)] + [("b", rnd.random()) for _ in range(2000)]
    rows += [("c", 1.0), ("c", 2.0), ("c", 3.0), ("c", 4.0), ("c", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.present, r.median) for r in exact_median(df, ["g"], "v", accuracy=100).collect()}
    for key in ("a", "b"):
        vals = [v for k, v in rows if k == key]
        assert got[key] == (len(vals), float(np.median(vals)))
    assert got["c"] == (4, 2.5) and got["d"] == (0, None)


def test_exact_median_joins_no_rows_by_shuffle(spark):
    from tabrisk.operators.ordering import exact_median

    df = spark.range(1000).selectExpr("id % 2 AS g", "CAST(id AS DOUBLE) AS v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = exact_median(df, ["g"], "v")
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert {r.g: r.median for r in got.collect()} == {0: 499.0, 1: 500.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Brackets go to the rows; only two tables of one row per group are left to join.
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
