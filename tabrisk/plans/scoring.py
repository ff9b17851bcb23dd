"""Scoring jobs with stored linear models and int8 weight artifacts.

Records are scored with compiled term expressions (see ``operators.linear``):
one scan of the records, no join with the model table, no Python in the
per-row path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.labels import encode_label, label_name
from tabrisk.functions.schema import RAW_FEATURES
from tabrisk.functions.tiers import predicted_label, risk_tier, round_half_even
from tabrisk.operators import evaluation as ev
from tabrisk.operators import linear
from tabrisk.operators.ordering import exact_auc
from tabrisk.operators.records import clean_records, training_rows
from tabrisk.session import collect_bounded, new_output_dir, read_table
from tabrisk.sources.portable import load_portable_models, write_portable_models

# The logistic model used by scoring jobs unless another model_id is given.
DEFAULT_MODEL_ID = 101


def _records(spark, data_dir, extra=()):
    """The raw training table narrowed to the id, the eight features and ``extra`` columns."""
    return read_table(spark, data_dir, "health_records").select("record_id", *RAW_FEATURES, *extra)


def _terms(spark, data_dir):
    return read_table(spark, data_dir, "model_terms")


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and hard label of every record under each logistic model."""
    models = linear.load_models(_terms(spark, data_dir), family="logistic")
    recs = clean_records(_records(spark, data_dir))
    scored = linear.score_many(recs, ["record_id"], [(mid, linear.probability(m)) for mid, m in models.items()],
                               "model_id")
    return scored.select(F.col("model_id").cast("bigint"), "record_id", "probability",
                         predicted_label("probability").alias("predicted_label"))


def score_with_portable_int8(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pack every logistic model into one int8 file, and score the uploaded rows with nothing but these files."""
    path = write_portable_models(_terms(spark, data_dir), output or new_output_dir(spark, "portable_models"))
    models = load_portable_models(spark, path)
    rows = read_table(spark, data_dir, "upload_rows").select("upload_id", F.col("row_no").alias("sample_no"), *RAW_FEATURES)
    scored = linear.score_many(rows, ["upload_id", "sample_no"], list(models.items()), "model_id")
    return scored.select(F.col("model_id").cast("bigint"), "upload_id", "sample_no", risk_tier("probability").alias("risk_tier"), "probability")


def misclassified_rows(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Training records the model gets wrong, with features, label names and rounded probability."""
    model = linear.load_model(_terms(spark, data_dir), model_id)
    rows = training_rows(_records(spark, data_dir, ("diabetes",)))
    p = linear.probability(model)
    scored = rows.withColumn("__p", p).withColumn("__pred", predicted_label("__p"))
    return scored.filter(F.col("__pred") != F.col("label")).select(
        "record_id", *RAW_FEATURES,
        label_name("label").alias("actual_label"),
        label_name("__pred").alias("predicted_label"),
        round_half_even("__p").alias("positive_probability"),
    )


def clinic_tier_summary(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per clinic and tier under the default logistic model: records, confirmed positives, unknown labels."""
    model = linear.load_model(_terms(spark, data_dir), model_id)
    recs = clean_records(_records(spark, data_dir, ("clinic_code", "diabetes")))
    lab = encode_label("diabetes", trimmed=True)
    tiered = recs.select("clinic_code", risk_tier(linear.probability(model)).alias("risk_tier"), lab.alias("label"))
    return tiered.groupBy("clinic_code", "risk_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"),
        F.count_if(F.col("label").isNull()).cast("bigint").alias("unknown_labels"),
    )


def quantize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric int8 weights of every logistic model; forest models are left out."""
    return linear.quantize_terms(_terms(spark, data_dir))


def load_int8_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved artifact with its format check and weight-versus-term count check."""
    checked = linear.check_artifacts(read_table(spark, data_dir, "int8_artifacts"), _terms(spark, data_dir))
    return checked.select("artifact_id", "format", "valid", "n_weights", "n_terms", "usable", "reason")


def usable_artifacts(spark: SparkSession, data_dir: str) -> list:
    """Artifacts that pass both checks, with their weights, read to the driver (a small fixed table)."""
    checked = linear.check_artifacts(read_table(spark, data_dir, "int8_artifacts"), _terms(spark, data_dir))
    return collect_bounded(checked.filter("usable"), 10_000, "int8 artifacts")


def artifact_for_scoring(spark: SparkSession, data_dir: str, artifact_id: int):
    """One artifact by id; fails naming the tag when its format is unknown."""
    checked = linear.check_artifacts(
        read_table(spark, data_dir, "int8_artifacts").filter(F.col("artifact_id") == artifact_id),
        _terms(spark, data_dir),
    ).collect()
    if not checked:
        raise KeyError(f"int8 artifact {artifact_id} not found")
    a = checked[0]
    if not a["valid"]:
        raise ValueError(f"int8 artifact {artifact_id} has an unknown format tag: {a['format']!r}")
    if not a["usable"]:
        raise ValueError(f"int8 artifact {artifact_id} cannot be used: {a['reason']}")
    return a


def int8_probability(models: dict, art) -> F.Column:
    model = models[art["model_id"]]
    return linear.probability(model, weights=linear.dequantize(art["weights_int8"], art["weight_scale"]),
                              intercept=art["intercept"])


def score_int8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored with every usable int8 artifact (dequantized weights, sigmoid, 0.5 cut)."""
    arts = usable_artifacts(spark, data_dir)
    models = linear.load_models(_terms(spark, data_dir))
    recs = clean_records(_records(spark, data_dir))
    scorers = [(a["artifact_id"], int8_probability(models, a)) for a in arts]
    scored = linear.score_many(recs, ["record_id"], scorers, "artifact_id")
    return scored.select(F.col("artifact_id").cast("bigint"), "record_id", "probability",
                         predicted_label("probability").alias("predicted_label"))


def int8_vs_float_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logistic model against its own int8 quantization on labelled records."""
    terms = _terms(spark, data_dir)
    models = linear.load_models(terms, family="logistic")
    q = collect_bounded(linear.quantize_terms(terms), linear.MAX_TERMS, "quantized terms")
    qw: dict[int, dict] = {}
    for r in q:
        qw.setdefault(r["model_id"], {})[r["position"]] = (r["weight_int8"], r["weight_scale"])
    rows = training_rows(_records(spark, data_dir, ("diabetes",)))
    parts = []
    for mid, m in models.items():
        ints = [qw[mid][t.position][0] for t in m.terms]
        scale = next(iter(qw[mid].values()))[1]
        pf = linear.probability(m)
        pq = linear.probability(m, weights=linear.dequantize(ints, scale))
        parts.append(F.struct(F.lit(mid).alias("model_id"), pf.alias("pf"), pq.alias("pq")))
    ex = rows.select("label", F.explode(F.array(*parts)).alias("s")).select(
        "label", "s.model_id", "s.pf", "s.pq",
        predicted_label("s.pf").alias("lf"), predicted_label("s.pq").alias("lq"))
    return ex.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.avg((F.col("lf") == F.col("label")).cast("double")).alias("float_accuracy"),
        F.avg((F.col("lq") == F.col("label")).cast("double")).alias("int8_accuracy"),
        F.avg("pf").alias("float_mean_probability"),
        F.avg("pq").alias("int8_mean_probability"),
        F.avg((F.col("lf") == F.col("lq")).cast("double")).alias("agreement"),
    ).select(F.col("model_id").cast("bigint"), "records", "float_accuracy", "int8_accuracy",
             "float_mean_probability", "int8_mean_probability", "agreement")


def save_term_artifacts(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Quantize every logistic model of the term table and save one int8 artifact per model.

    Each artifact carries the format tag, scale, weights in term order, the
    float intercept, class names (negative first) and feature names.  Forest
    models are not quantized.  Returns what was written.
    """
    from tabrisk.sources.artifacts import write_artifacts

    q = linear.quantize_terms(_terms(spark, data_dir))
    terms = F.sort_array(F.collect_list(F.struct("position", "weight_int8", "feature")))
    arts = q.groupBy("model_id").agg(
        terms.alias("t"), F.first("weight_scale").alias("weight_scale"), F.first("intercept").alias("intercept"))
    out = arts.select(
        "model_id", F.lit(linear.INT8_FORMAT).alias("format"), "weight_scale",
        F.col("t.weight_int8").alias("weights_int8"), "intercept",
        F.array(F.lit("negative"), F.lit("positive")).alias("classes"), F.col("t.feature").alias("features"),
        F.lit("weights in term order; preprocessing from the linked model's terms").alias("note"),
    )
    written = write_artifacts(out, path)
    return spark.read.schema(out.schema).json(written)


def external_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every logistic model on labelled uploaded rows beside that on the health records."""
    models = linear.load_models(_terms(spark, data_dir), family="logistic")
    records = clean_records(_records(spark, data_dir, ("diabetes",))).select(
        F.lit("internal").alias("source"), encode_label("diabetes", trimmed=True).alias("label"), *RAW_FEATURES)
    uploads = read_table(spark, data_dir, "upload_rows").select(
        F.lit("external").alias("source"), encode_label("class").alias("label"), *RAW_FEATURES)
    labelled = records.unionByName(uploads).filter(F.col("label").isNotNull())
    scored = linear.score_many(labelled, ["source", "label"], [(k, linear.probability(m)) for k, m in models.items()], "model_id")
    scored = scored.withColumns({"model_id": F.col("model_id").cast("bigint"), "predicted": predicted_label("probability")})
    keys = ["model_id", "source"]
    return ev.classification_metrics(scored, keys).join(exact_auc(scored, keys, "probability", "label"), keys).select(
        *keys, "n", "positives", "accuracy", "precision", "recall", "f1", "roc_auc")
