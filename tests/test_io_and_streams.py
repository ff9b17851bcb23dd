"""Sources, sinks and streams: byte-order marks, workbooks, encodings, restarts."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F


def _workbook(cells_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells_xml}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


def test_intake_stream_restart_adds_no_duplicates(spark, small_dir, scratch_dir):
    from tabrisk.streaming.scoring_streams import score_intake_stream, stream_tier_counts

    out = os.path.join(scratch_dir, "intake")
    first = score_intake_stream(spark, small_dir, out).count()
    again = score_intake_stream(spark, small_dir, out).count()
    forms = spark.read.parquet(os.path.join(small_dir, "intake_forms.parquet")).count()
    assert first == again == forms
    counts_dir = os.path.join(scratch_dir, "counts")
    a = {(r.channel, r.outcome): r.submissions for r in stream_tier_counts(spark, small_dir, counts_dir).collect()}
    b = {(r.channel, r.outcome): r.submissions for r in stream_tier_counts(spark, small_dir, counts_dir).collect()}
    assert a == b and sum(a.values()) == forms


def test_record_stream_keeps_one_row_per_record(spark, odd_dir, scratch_dir):
    from tabrisk.streaming.scoring_streams import score_new_records_stream

    out = os.path.join(scratch_dir, "records")
    risk = score_new_records_stream(spark, odd_dir, out)
    again = score_new_records_stream(spark, odd_dir, out)
    distinct = spark.read.parquet(os.path.join(odd_dir, "health_records.parquet")).select("record_id").distinct().count()
    assert risk.count() == again.count() == distinct
    assert risk.select("record_id").distinct().count() == distinct


def test_artifact_files_reject_unknown_tags(spark, scratch_dir):
    from tabrisk.sources.artifacts import ARTIFACT_SCHEMA, load_artifacts, write_artifacts

    good = spark.createDataFrame([("risk_logistic_int8_v1", 0.5, [1, -2], -1.0, ["negative", "positive"], ["a", "b"], "n")],
                                 ARTIFACT_SCHEMA)
    write_artifacts(good, os.path.join(scratch_dir, "good"))
    assert load_artifacts(spark, os.path.join(scratch_dir, "good")).first().weights_int8 == [1, -2]
    bad = good.withColumn("format", F.lit("risk_logistic_int8_v0"))
    write_artifacts(bad, os.path.join(scratch_dir, "bad"))
    with pytest.raises(ValueError, match="risk_logistic_int8_v0"):
        load_artifacts(spark, os.path.join(scratch_dir, "bad"))


def test_late_records_are_scored_after_a_restart(spark, small_dir, scratch_dir):
    """Newer files arrive first, then older ones and repeated deliveries."""
    from tabrisk.streaming.scoring_streams import score_new_records_stream

    records = spark.read.parquet(os.path.join(small_dir, "health_records.parquet")).orderBy("loaded_at").coalesce(1)
    cut = records.approxQuantile("record_id", [0.5], 0.0)[0]
    middle = records.selectExpr("percentile(unix_seconds(loaded_at), 0.5)").first()[0]
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "risk")
    spark.read.parquet(os.path.join(small_dir, "model_terms.parquet")).write.parquet(f"{data}/model_terms.parquet")
    newer = records.where(F.unix_seconds("loaded_at") > middle)
    newer.write.parquet(f"{data}/health_records.parquet")
    assert score_new_records_stream(spark, data, out).count() == newer.select("record_id").distinct().count()
    records.where((F.unix_seconds("loaded_at") <= middle) | (F.col("record_id") > cut)).write.mode("append").parquet(f"{data}/health_records.parquet")
    risk = score_new_records_stream(spark, data, out)
    assert risk.count() == risk.select("record_id").distinct().count() == records.select("record_id").distinct().count()


def test_latest_scores_take_late_and_tied_rows(spark, scratch_dir):
    from tabrisk.plans.monitoring import write_latest_scores

    kinds = "score_id long, record_id long, model_version string, scored_at timestamp, logged_at timestamp, probability double"
    rows = [(1, 10, "a", "2024-01-02", "2024-01-05", 0.1), (2, 11, "a", "2024-01-01", "2024-01-05", 0.2)]
    late = [(3, 10, "a", "2024-01-03", "2024-01-04", 0.3), (4, 11, "a", "2023-12-01", "2024-01-05", 0.4), (1, 10, "a", "2024-01-02", "2024-01-05", 0.1)]

    def frame(data):
        return spark.createDataFrame(data, kinds.replace("timestamp", "string")).selectExpr(
            "score_id", "record_id", "model_version", "timestamp(scored_at) scored_at", "timestamp(logged_at) logged_at", "probability")

    table = os.path.join(scratch_dir, "latest")
    write_latest_scores(spark, frame(rows), table)
    for _ in range(2):
        got = write_latest_scores(spark, frame(late), table)
        assert sorted((r.record_id, r.score_id, r.times_scored) for r in got.collect()) == [(10, 3, 2), (11, 2, 2)]
