"""Allow or block web addresses by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.session import read_table

# (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# The labelled addresses are made of every pair of neighbouring words in one list, in each shape.
UNWANTED = ("casino", "bets", "free", "win", "pills", "cheap", "adult", "x", "ads", "track", "spam", "farm", "poker", "viagra",
            "xxx", "porn", "jackpot", "loans", "replica", "escort", "slots", "banner", "click", "popunder", "malware", "crack", "warez")
ORDINARY = ("news", "the", "library", "and", "science", "garden", "school", "in", "history", "music", "travel", "on", "weather",
            "recipes", "there", "health", "research", "art", "nation", "sport", "museum", "then", "city", "house", "docs", "forum", "her")
SHAPES = ("http://{0}-{1}.example.com/en/12", "https://www.{0}-{1}.example.org/de/7.html", "https://{0}{1}.example.net/fr/310/",
          "http://blog.{1}-{0}.example.com/es/45", "https://m.{0}.example.org/en/8231", "https://{1}.example.net/")
GRAM = 4
FEATURES = 1 << 16
# The model blocks only what it is this sure of; words it never saw leave it undecided.
BLOCK_ABOVE = 0.8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct of verdict and rule of the longest rule that fits a host, or one of its parents, and a path; else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def _features(urls: DataFrame) -> DataFrame:
    """Add hashed counts of the characters' n-grams; host and path start with marks of their own."""
    letters = F.split(F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$$")), "")
    grams = NGram(n=GRAM, inputCol="__letters", outputCol="__grams").transform(urls.withColumn("__letters", letters))
    return HashingTF(numFeatures=FEATURES, inputCol="__grams", outputCol="__features").transform(grams).drop("__letters", "__grams")


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit on host, path and verdict (allow or block); None unless both verdicts occur."""
    table = saved(labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")), "labelled-urls")
    if table.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(featuresCol="__features", regParam=0.003, maxIter=25).fit(_features(table))


def judge_urls(urls: DataFrame, model: LogisticRegressionModel | None, rules: tuple = RULES) -> DataFrame:
    """Add host, path, rule, verdict and ``block_probability`` (null where a rule decides) to rows with a ``url``.

    Columns of the same names are replaced.  A null address has neither host
    nor path.  Without a model, or for an address without host and path, what no rule
    blocks is allowed.
    """
    parts = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parts = parts.withColumn("__rule", longest_rule(F.col("host"), F.col("path"), rules))
    chance = F.lit(0.0)
    if model is not None:
        parts = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("__chance").transform(_features(parts))
        chance = F.when(F.concat("host", "path") != "", vector_to_array("__chance")[1]).otherwise(0.0)
    parts = parts.withColumn("block_probability", F.when(F.col("__rule").isNull(), chance))
    verdict = F.coalesce(F.col("__rule.verdict"), F.when(F.col("block_probability") > BLOCK_ABOVE, "block").otherwise("allow"))
    results = ("host", "path", "rule", "verdict", "block_probability")
    return parts.select(*(f"`{c}`" for c in urls.columns if c not in results), "host", "path", F.col("__rule.rule").alias("rule"),
                        verdict.alias("verdict"), "block_probability")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of addresses with a verdict each, to fit the model on."""
    rows = [(verdict, shape.format(first, second)) for verdict, words in (("block", UNWANTED), ("allow", ORDINARY))
            for first, second in zip(words, words[1:] + words[:1]) for shape in SHAPES]
    urls = spark.createDataFrame(rows, "verdict string, url string").coalesce(1)
    return urls.select("verdict", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address: the rule's, or else the model's."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(urls, fit_url_model(labelled_urls(spark))).drop("url")
