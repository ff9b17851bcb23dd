"""Splits of rows without a key, models in single files, and features taken from a table's schema."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabrisk.plans.schema_training import score_table, train_on_table
from tabrisk.session import read_table
from tabrisk.sources.portable import load_portable_models, write_portable_models


def test_model_files_hold_everything(spark, small_dir, scratch_dir):
    terms = read_table(spark, small_dir, "model_terms")
    path = write_portable_models(terms, scratch_dir)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) == terms.where("family = 'logistic'").select("model_id").distinct().count()
    with open(files[0], encoding="utf-8") as f:
        model = json.load(f)
    assert {"format", "model", "weight_scale", "intercept", "terms"} <= set(model) and "source_column" in model["terms"][0]
    assert list(load_portable_models(spark, files[0])) == [model["model"]]
    tree = terms.where("family = 'forest'").first().model_id
    with pytest.raises(TypeError, match=str(tree)):
        write_portable_models(terms, scratch_dir, tree)
    os.makedirs(f"{scratch_dir}/other")
    with open(f"{scratch_dir}/other/model.json", "w", encoding="utf-8") as f:
        json.dump(model | {"format": "unheard_of"}, f)
    with pytest.raises(ValueError, match="unheard_of"):
        load_portable_models(spark, f"{scratch_dir}/other")


def test_missing_numbers_in_a_model_file(spark, scratch_dir):
    schema = ("model_id long, family string, position int, feature string, source_column string, level string, fill_level string, "
              "fill_number double, center double, spread double, weight double, intercept double")
    # A made-up model without a fill value, at weight 0.
    terms = [(1, "logistic", 1, "num__age", "age", None, None, None, 1.0, 2.0, 0.0, 0.0), (1, "logistic", 2, "cat__sex_M", "sex", "M", None, None, None, None, 1.0, 0.0)]
    p = load_portable_models(spark, write_portable_models(spark.createDataFrame(terms, schema), scratch_dir))[1]
    rows = spark.createDataFrame([(1, 5.0, None), (2, None, "M"), (3, float("nan"), "M"), (4, 5.0, "M ")], "i int, age double, sex string")
    got = {r.i: r.p for r in rows.select("i", p.alias("p")).collect()}
    assert got == {1: 0.5, 2: None, 3: None, 4: pytest.approx(1 / (1 + np.exp(-1.0)))}


def test_features_come_from_the_schema(spark, scratch_dir):
    rng = np.random.default_rng(0)
    rows = [(i, int(i % 3 == 0), float(rng.normal() + (i % 3 == 0)), int(rng.integers(5)), f"c{rng.integers(4)}", f"u{i}", bool(i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, label int, x double, n int, `clinic` string, `file` string, flag boolean")
    trained = train_on_table(df, f"{scratch_dir}/a", id_col="id", max_levels=10)
    roles = {r["column"]: r["role"] for r in spark.read.json(f"{trained}/features").collect()}
    assert roles == {"x": "numeric", "n": "numeric", "clinic": "categorical", "flag": "categorical", "file": "left out"}
    first = {r.id: r.probability for r in score_table(df.drop("file", "label"), trained, "id").collect()}
    other = df.select("flag", F.col("n").cast("double").alias("n"), "id", "clinic", "x", "label")
    second = {r.id: r.probability for r in score_table(other, train_on_table(other, f"{scratch_dir}/b", id_col="id", max_levels=10), "id").collect()}
    assert len(first) == 300 and np.allclose([first[i] for i in range(300)], [second[i] for i in range(300)], rtol=1e-6)
    with pytest.raises(ValueError, match="n, x, clinic"):
        score_table(df.select("id", "flag"), trained, "id")
