"""Order-dependent computations that do not funnel a group into one task.

A window partitioned only by a low-cardinality key (a binary label, a model
version) sorts the whole group in one task.  The helpers here split each
group into order-preserving buckets, total the buckets in a small table,
prefix-sum that table, and finish with windows inside single buckets, so
the work spreads over groups x buckets tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.session import shared_dir

# Buckets per group for ordered ranks.  The offset table has at most
# groups x RANK_BUCKETS rows, which bounds what is broadcast.
RANK_BUCKETS = 4096


def ranked_within(df: DataFrame, group_cols: list[str], bucket: Column, order: list[Column],
                  rank_col: str = "rank", n_buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add a 1-based ``rank_col`` ordering rows within each group.

    ``bucket`` must be an integer in [0, n_buckets) that is monotone in the
    order (rows of a lower bucket come first).  ``order`` breaks ties within a
    bucket and must make the order total.  Also adds ``group_rows``, the row
    count of the row's group.
    """
    b = "__bucket"
    withb = df.withColumn(b, bucket)
    totals = withb.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_cols).orderBy(b)
    offsets = totals.select(
        *group_cols,
        b,
        (F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(*group_cols)).alias("group_rows"),
    ).fillna(0, subset=["__offset"])
    # The offset table has at most groups x n_buckets rows; adaptive execution
    # measures it after its stage runs and broadcasts it when it is small.
    joined = withb.join(offsets, on=[*group_cols, b], how="inner")
    inner = Window.partitionBy(*group_cols, b).orderBy(*order)
    return joined.withColumn(rank_col, F.col("__offset") + F.row_number().over(inner)).drop(b, "__offset")


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Add ``before_<v>``: the sum of each value over the group's rows with a smaller ``order_col``.

    Rows with equal order share the result only if they are one row, so the
    input has one row per group and order.  A range partitioning cuts the
    rows into even runs, whatever the groups' sizes and the order's
    distribution; the runs' sums are a small table whose own running sums
    shift the windows inside the runs.  The runs are checkpointed, since a
    second sampling could cut them elsewhere.
    """
    shared_dir(df.sparkSession)
    runs = df.repartitionByRange(*group_cols, order_col).withColumn("__run", F.spark_partition_id()).checkpoint()
    ahead = Window.partitionBy(*group_cols).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.groupBy(*group_cols, "__run").agg(*(F.sum(v).alias(f"__{v}") for v in value_cols)).select(
        *group_cols, "__run", *(F.coalesce(F.sum(f"__{v}").over(ahead), F.lit(0)).alias(f"__{v}") for v in value_cols))
    inside = Window.partitionBy(*group_cols, "__run").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return runs.join(offsets, [*group_cols, "__run"]).withColumns(
        {f"before_{v}": F.col(f"__{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in value_cols}
    ).drop("__run", *(f"__{v}" for v in value_cols))


def auc_from_counts(counts: DataFrame, group_cols: list[str], score_col: str,
                    pos_col: str = "pos", neg_col: str = "neg") -> DataFrame:
    """Exact ROC AUC per group from per-score positive and negative counts.

    ``counts`` has one row per group and distinct score.  AUC is
    sum(pos * (negatives scoring lower + neg / 2)) / (P * N): ties count one
    half.  NULL when a class is absent.
    """
    g = list(group_cols)
    below = running_totals(counts, g, score_col, [neg_col])
    return below.groupBy(*g).agg(
        F.sum(pos_col).alias("positives"),
        F.sum(neg_col).alias("negatives"),
        F.sum(F.col(pos_col) * (F.col(f"before_{neg_col}") + F.col(neg_col) / 2.0)).alias("__num"),
    ).select(
        *g,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


def exact_auc(df: DataFrame, group_cols: list[str], score_col: str, label_col: str) -> DataFrame:
    """Exact ROC AUC per group of a scored, labelled table (ties count one half)."""
    counts = df.groupBy(*group_cols, score_col).agg(
        F.sum(F.col(label_col)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label_col)).cast("bigint").alias("neg"),
    )
    return auc_from_counts(counts, group_cols, score_col)


def binned_auc(df: DataFrame, group_cols: list[str], score_col: str, label_col: str, n_bins: int = 1000,
               lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Approximate AUC treating scores in the same equal-width bin of [lo, hi] as tied.

    Only groups x bins counts are aggregated, so it is cheap for monitoring.
    """
    per_unit = n_bins / (hi - lo)
    b = F.least(F.greatest(F.floor((F.col(score_col) - F.lit(lo)) * F.lit(per_unit)), F.lit(0)), F.lit(n_bins - 1)).cast("int")
    counts = df.groupBy(*group_cols, b.alias("__score_bin")).agg(
        F.sum(F.col(label_col)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label_col)).cast("bigint").alias("neg"),
    )
    w = Window.partitionBy(*group_cols).orderBy("__score_bin").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("__below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
        .groupBy(*group_cols)
        .agg(
            F.sum("pos").cast("bigint").alias("positives"),
            F.sum("neg").cast("bigint").alias("negatives"),
            F.sum(F.col("pos") * (F.col("__below") + F.col("neg") / 2.0)).alias("__num"),
        )
        .select(
            *group_cols, "positives", "negatives",
            F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("__num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
        )
    )


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) of a column per group.

    A bounded quantile sketch first brackets the middle ranks: values at the
    approximate 0.5 -/+ 2/accuracy quantiles have ranks within n/accuracy of
    those, so the exact middle values lie between them.  Rows inside the
    bracket are counted per distinct value and those below it all together,
    so no task holds more than the bracket of one group whatever the group's
    size.  Only the brackets, one row per group, are broadcast; the rows stay
    where they are read.  Returns group columns, ``present`` (non-NULL count)
    and ``median`` (NULL when present is 0).
    """
    g = list(group_cols)
    base = df.select(*g, F.col(value_col).cast("double").alias("__v"))
    eps = 2.0 / accuracy
    bounds = base.groupBy(*g).agg(
        F.count("__v").alias("present"),
        F.percentile_approx("__v", [0.5 - eps, 0.5 + eps], accuracy).alias("__q"),
    ).select(*g, "present", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
    # Values below the bracket share one NULL entry, which sorts first.
    counts = (base.join(F.broadcast(bounds), g).filter(F.col("__v") <= F.col("__hi"))
              .groupBy(*g, "present", F.when(F.col("__v") >= F.col("__lo"), F.col("__v")).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*g).orderBy(F.col("__v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("present")
    ranked = counts.withColumn("__cum", F.sum("__c").over(w))
    picked = ranked.groupBy(*g).agg(
        F.min(F.when(F.col("__cum") >= F.floor((n + 1) / 2), F.col("__v"))).alias("__v1"),
        F.min(F.when(F.col("__cum") >= F.floor(n / 2) + 1, F.col("__v"))).alias("__v2"),
    )
    return bounds.select(*g, "present").join(picked, g, "left").select(
        *g, "present", F.when(F.col("present") > 0, (F.col("__v1") + F.col("__v2")) / 2.0).alias("median"))
