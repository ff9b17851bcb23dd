"""Risk tiers, notes and probability rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_CUT = 0.7
WATCH_CUT = 0.5

# One explanatory sentence per tier.
TIER_NOTES = {
    "high": "High estimated risk: refer for a confirmatory diabetes test soon.",
    "watch": "Elevated estimated risk: repeat screening and review lifestyle factors.",
    "low": "Low estimated risk: continue routine screening.",
}


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def risk_tier(prob: Column | str, high: float = HIGH_CUT, watch: float = WATCH_CUT) -> Column:
    """high at p >= 0.7, watch at p >= 0.5, else low, on the unrounded value.

    NULL and NaN give NULL (Spark orders NaN above every number, so it is
    guarded explicitly).
    """
    p = _c(prob)
    valid = p.isNotNull() & ~F.isnan(p)
    return (
        F.when(~valid, F.lit(None).cast("string"))
        .when(p >= F.lit(high), F.lit("high"))
        .when(p >= F.lit(watch), F.lit("watch"))
        .otherwise(F.lit("low"))
    )


def tier_note(tier: Column | str, notes: dict | None = None) -> Column:
    """The fixed sentence for a tier; NULL for a NULL tier."""
    notes = notes or TIER_NOTES
    m = F.create_map(*[x for k, v in notes.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, _c(tier))


def round_half_even(prob: Column | str, places: int = 4) -> Column:
    """Round half to even on the scaled binary value, as NumPy's ``round`` does.

    0.00015 gives 0.0001 (its double is just below the half); NaN gives NULL.
    """
    p = _c(prob)
    scale = float(10 ** places)
    return F.when(~F.isnan(p), F.rint(p * F.lit(scale)) / F.lit(scale))


def predicted_label(prob: Column | str, threshold: float = 0.5) -> Column:
    """1 when p >= threshold (exactly 0.5 is positive), else 0; NULL for NULL/NaN."""
    p = _c(prob)
    return F.when(p.isNull() | F.isnan(p), F.lit(None)).when(p >= F.lit(threshold), 1).otherwise(0).cast("int")


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
