"""Linear scoring, int8 quantization and the balanced logistic fit."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import linear
from tabrisk.operators.features import fit_preprocessing, encode, encoded_names


def _numeric_model(weights, scale=None, intercept=0.0):
    terms = [linear.Term(i + 1, f"num__x{i}", f"x{i}", None, None, 0.0, 0.0, 1.0, float(w))
             for i, w in enumerate(weights)]
    return linear.LinearModel(1, "logistic", intercept, terms)


def test_int8_golden_vectors(spark):
    ints = [59, 12, 9, 35, 127, 71, -14, -32]
    scale = 0.018505004447276197
    icpt = -2.4758869332467492
    model = _numeric_model([0.0] * 8, intercept=icpt)
    vecs = [[0.0] * 8, [0, 0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 0, 1.2, 0, 0, 0], [0, 0, 0, 0, 1, 1, 0, 0], [1.0] * 8]
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in vecs], ", ".join(f"x{i} double" for i in range(8)))
    p = linear.probability(model, weights=linear.dequantize(ints, scale), intercept=icpt)
    got = [round(r[0], 4) for r in df.select(p).collect()]
    assert got == [0.0776, 0.4686, 0.5852, 0.7664, 0.9216]


def test_quantize_examples(spark):
    rows = [(1, "logistic", i + 1, f"num__x{i}", f"x{i}", w, 0.0) for i, w in enumerate([127.0, 2.5, 3.5, -127.0])]
    rows += [(2, "logistic", 1, "num__x0", "x0", 0.0, 0.0), (2, "logistic", 2, "num__x1", "x1", 0.0, 0.0)]
    rows += [(3, "forest", 1, "num__x0", "x0", 0.4, None)]
    terms = spark.createDataFrame(rows, "model_id long, family string, position int, feature string, "
                                        "source_column string, weight double, intercept double")
    q = {(r.model_id, r.position): (r.weight_int8, r.weight_scale) for r in linear.quantize_terms(terms).collect()}
    assert [q[(1, i)][0] for i in range(1, 5)] == [127, 2, 4, -127] and q[(1, 1)][1] == 1.0
    assert q[(2, 1)] == (0, 1.0) and (3, 1) not in q
    with pytest.raises(TypeError):
        linear.require_linear(terms, 3)


def test_quantization_error_bound(spark):
    rng = np.random.default_rng(1)
    w = rng.normal(size=20)
    rows = [(9, "logistic", i + 1, f"num__x{i}", f"x{i}", float(v), 0.0) for i, v in enumerate(w)]
    terms = spark.createDataFrame(rows, "model_id long, family string, position int, feature string, "
                                        "source_column string, weight double, intercept double")
    out = linear.quantize_terms(terms).orderBy("position").collect()
    scale = out[0].weight_scale
    assert max(abs(r.weight_int8) for r in out) == 127
    for r, v in zip(out, w):
        assert abs(np.float32(v) - r.weight_int8 * scale) <= scale / 2 + 1e-7


def test_artifact_checks(spark):
    arts = spark.createDataFrame(
        [(1, 7, "risk_logistic_int8_v1", 0.1, [1, 2], -1.0), (2, 7, "RISK_LOGISTIC_INT8_V1", 0.1, [1, 2], -1.0),
         (3, None, None, 0.1, [1], -1.0), (4, 7, "risk_logistic_int8_v1", 0.1, [1], -1.0)],
        "artifact_id long, model_id long, format string, weight_scale double, weights_int8 array<tinyint>, intercept double")
    terms = spark.createDataFrame([(7, 1), (7, 2)], "model_id long, position int")
    got = {r.artifact_id: (r.valid, r.usable, r.n_terms) for r in linear.check_artifacts(arts, terms).collect()}
    assert got == {1: (True, True, 2), 2: (False, False, 2), 3: (False, False, 0), 4: (True, False, 2)}


def test_term_artifacts_round_trip(spark, small_dir, scratch_dir):
    from tabrisk.plans.scoring import save_term_artifacts

    out = save_term_artifacts(spark, small_dir, os.path.join(scratch_dir, "arts")).orderBy("model_id").collect()
    terms = spark.read.parquet(os.path.join(small_dir, "model_terms.parquet"))
    logistic = {r.model_id for r in terms.filter("family = 'logistic'").select("model_id").distinct().collect()}
    assert {r.model_id for r in out} == logistic
    for r in out:
        n = terms.filter(F.col("model_id") == r.model_id).count()
        assert len(r.weights_int8) == len(r.features) == n
        assert r.format == linear.INT8_FORMAT and r.classes == ["negative", "positive"]
