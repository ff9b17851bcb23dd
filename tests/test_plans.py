"""Physical-plan properties: scoring stays in the JVM, ordered work never funnels into one partition."""

import pytest

from tabrisk.plans import monitoring, scoring, uploads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [scoring.score_probabilities, scoring.score_int8, scoring.misclassified_rows,
                                uploads.score_upload_batch, uploads.prediction_table_wide,
                                uploads.score_upload_batch_int8])
def test_scoring_has_no_python_and_no_single_partition(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("fn", [ monitoring.roc_auc_exact,
                                monitoring.monthly_model_monitoring, monitoring.boundary_errors_review])
def test_ordered_work_is_partitioned(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(monitoring.confusion_matrix(spark, small_dir))
    assert "struct<record_id:bigint,diabetes:string>" in plan
