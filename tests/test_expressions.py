"""Edge cases of the column expressions and small operators, on rows built here."""

import pytest
from tabrisk.functions.parsing import parse_form_columns
from tabrisk.functions.text import strip_unicode
from tabrisk.functions.tiers import risk_tier, round_half_even, tier_note


def test_strip_removes_tabs_and_ideographic_spaces(spark):
    df = spark.createDataFrame([("\t Female　",), ("not current",), (None,), ("   ",), (" Male\n",)], "g string")
    got = [r[0] for r in df.select(strip_unicode("g")).collect()]
    assert got == ["Female", "not current", None, "", "Male"]
    twice = [r[0] for r in df.select(strip_unicode(strip_unicode("g"))).collect()]
    assert twice == got


def test_tiers_use_unrounded_probability(spark):
    df = spark.createDataFrame([(0.49996,), (0.5,), (0.69996,), (0.7,), (float("nan"),), (None,)], "p double")
    rows = df.select(risk_tier("p").alias("t"), round_half_even("p").alias("r"), tier_note(risk_tier("p")).alias("n")).collect()
    assert [r.t for r in rows] == ["low", "watch", "watch", "high", None, None]
    assert rows[2].r == 0.7 and rows[4].r is None
    assert len({r.n for r in rows[:4]}) == 3 and rows[4].n is None


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    vals = [0.00015, 0.00025, 0.12345, 0.99995, 0.5, 1e-9]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(round_half_even("p")).collect()]
    assert got == [float(np.round(v, 4)) for v in vals]


def test_form_parsing_first_failure_wins(spark):
    # Made-up form submissions for the test.
    rows = [
        ("Female", "", "2", "0", "never", "24", "5", "120"),
        ("Female", "130", "0", "0", "never", "24", "5", "120"),
        ("Male", "1e2", " 1 ", "0", "No Info", "12,5", "5", "120"),
        ("", "40", "0", "0", "never", "24", "5", "120"),
        ("Male", "４５", "0", "0", "never", "24", "5", "120"),
        ("Male", "40", "0", "0", "never", "24", "5", "inf"),
        ("Male", "40", "0", "0", "never", "24", "5", "1e999"),
    ]
    cols = ["gender", "age", "hypertension", "heart_disease", "smoking_history", "bmi", "HbA1c_level",
            "blood_glucose_level"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    p = parse_form_columns()
    out = df.select(p["error_field"].alias("e"), p["typed"]["age"].alias("age")).collect()
    assert [r.e for r in out] == ["age", None, "bmi", "gender", "age", "blood_glucose_level", "blood_glucose_level"]
    assert out[1].age == 130.0 and out[0].age is None
