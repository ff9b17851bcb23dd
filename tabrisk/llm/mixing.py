"""Mixing sources to target weights over the course of a training run.

Every source gets a target of words from its weight.  Its documents stand in
a shuffled order, repeated as often as the target needs.  A schedule says how
a source's weight changes during training; its integral is the source's
demand up to any moment.  Inverting that demand at a document's place in its
source's order gives the moment at which the document is due, and sorting by
it yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.session import read_table

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Each source's weight at the start and end of training relative to its mean, repeating.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
MOST_REPEATS = 3
# Pieces of every source's order that are summed apart; a piece is sorted by one task.
ORDER_BUCKETS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def _turn(values: tuple, place: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v) for v in values)), ((place - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share all words among the sources by weight, none above ``most_repeats`` times its own.

    ``sizes`` has one row per document with source and size.  What a source
    cannot take is shared by weight among the others: sources fill up in the
    order of their limit per unit of weight, so the level at which the rest
    stops follows from running sums.  Adds ``target`` (double) to source,
    ``source_size`` and ``place`` (from 1, by code point, null last).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", _turn(weights, F.col("place"))).withColumn("most", F.col("source_size") * float(most_repeats))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    open_ = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    return (ranked.withColumn("level", level).withColumn("level", F.max(open_).over(everything))
            .select("source", "source_size", "place",
                    F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.lit(0.0)).alias("target")))


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, schedules: tuple = SCHEDULES,
             most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix takes of each document, and when.

    ``docs`` has doc_id, text and source.  A document's size is its number of
    words (null text: 0).  Returns doc_id, source, size, source_size, target,
    ``taken`` (words, repeats counted) and ``positions``: the moment from 0 to
    1 at which each copy is due.  A source's taken words add up to its rounded
    target: its last copy may be taken in part.  Equal rows share their place
    in the order by turns.  An empty document takes part with no words and no
    position.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size")), "mix-sizes")
    order = F.xxhash64("doc_id")
    sizes = sizes.withColumn("bucket", F.pmod(order, F.lit(ORDER_BUCKETS)))
    targets = source_targets(sizes, weights, most_repeats)
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .select("source", "bucket", F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("ahead")))
    buckets = buckets.join(targets, buckets["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    within = Window.partitionBy("source", "bucket").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("s").join(
        buckets.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("s.bucket") == F.col("b.bucket")))
    begins = [F.col("ahead") + F.col("before") + F.col("source_size") * k for k in range(most_repeats)]
    whole = F.round("target").cast("bigint")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), whole - b)) for b in begins), F.lit(0))
    first, last = _turn(tuple(s[0] for s in schedules), F.col("place")), _turn(tuple(s[1] for s in schedules), F.col("place"))

    def due(begin: Column) -> Column:
        share = begin / F.col("target")
        return F.when(first == last, share).otherwise(
            (F.sqrt(first * first + (last * last - first * first) * share) - first) / (last - first))

    positions = F.filter(F.array(*(F.when((F.col("size") > 0) & (b < whole), due(b)) for b in begins)), lambda p: p.isNotNull())
    return placed.select("doc_id", "s.source", "size", "source_size", "target", taken.cast("bigint").alias("taken"), positions.alias("positions"))


def mix_corpus(docs: DataFrame, **settings) -> DataFrame:
    """Rows of ``docs`` in training order, each as often as the mix takes it.

    A copy that a source's target takes only in part is kept whole.  Rows with
    equal doc_id and source, nulls included, are copies of one document.
    """
    plan = plan_mix(docs, **settings).select(F.col("doc_id").alias("__doc"), F.col("source").alias("__source"), "positions")
    plan = plan.groupBy("__doc", "__source").agg(F.max("positions").alias("positions"))
    plan = plan.withColumn("__due", F.explode("positions")).drop("positions")
    joined = docs.join(plan, docs["doc_id"].eqNullSafe(plan["__doc"]) & docs["source"].eqNullSafe(plan["__source"]))
    return joined.repartitionByRange("__due", "__doc").sortWithinPartitions("__due", "__doc").select(*(docs[c] for c in docs.columns))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with the default weights takes."""
    return plan_mix(read_table(spark, data_dir, "documents")).drop("source")
