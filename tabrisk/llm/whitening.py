"""Whiten vectors: project them on the principal components of all distinct ones, with unit variance on each.

The covariance comes from sums of whole numbers, so it is exact however the
rows are spread over tasks.  Its eigenvectors are found in single precision
and then corrected by matrix products in extended precision (the iteration of
Ogita and Aishima); eigenvalues too close to tell apart get a small
eigenproblem of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.blocks import saved
from tabrisk.llm.vectors import exact_products, is_finite, matrix
from tabrisk.session import read_table

COMPONENTS = 4
# Rows whose products are summed at once.
SLICE = 4096
# Each correction squares the error, so single precision needs three or four.
CORRECTIONS = 12
TOTAL = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """Sums over the distinct vectors, and their components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _near_runs(values: np.ndarray, reach: float) -> list[np.ndarray]:
    """Groups of eigenvalues that no gap wider than ``reach`` divides."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > reach) + 1
    return [run for run in np.split(order, cuts) if len(run) > 1]


def symmetric_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix in extended precision.

    The largest entry of each eigenvector is positive.
    """
    scale = np.abs(a).max(initial=0) or np.longdouble(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.sqrt((a * a).sum())
    enough = 8 * len(a) * np.finfo(np.longdouble).eps * size
    for _ in range(CORRECTIONS):
        skew, inner = one - x.T @ x, x.T @ a @ x
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        rest = inner - np.diag(values)
        error = np.sqrt((rest * rest).sum()) + size * np.sqrt((skew * skew).sum())
        if error <= enough:
            break
        # First-order corrections hold only where a gap is far wider than the error.
        gaps, reach = values - values[:, None], 1000 * error
        far = np.abs(gaps) > reach
        x = x + x @ np.where(far, (inner + values * skew) / np.where(far, gaps, 1), skew / 2)
        for run in _near_runs(values, reach):
            part = x[:, run]
            block = part.T @ a @ part - values[run].mean() * (part.T @ part)
            widest = np.abs(block).max()
            if widest > enough:
                x[:, run] = part @ np.linalg.eigh((block / widest).astype(np.float64))[1]
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))]) / np.sqrt((x * x).sum(axis=0))
    return values[order] * scale, x


def _exact_moments(vectors: DataFrame, shift: np.ndarray) -> np.ndarray:
    """Exact sums of all products of (1, x - shift) with itself: the count, the sums and the second moments."""
    width = len(shift)

    def run(batches):
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                points = matrix(batch.column("vector").slice(low, SLICE), width, np.int64) - shift
                points = np.hstack([np.ones((len(points), 1), np.int64), points]).T
                total += exact_products(points, points)
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()), pa.array(total.ravel().tolist(), TOTAL)], ["i", "j", "total"])

    parts = vectors.mapInArrow(run, "i bigint, j bigint, total decimal(38,0)")
    found = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1), object)
    moments[found["i"].to_numpy(), found["j"].to_numpy()] = [int(t) for t in found["total"].to_pylist()]
    return moments


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors, each counted once, however often it is repeated.

    ``vectors`` has ``vector``, an array of whole numbers (bigint) under 2**24
    in size; rows where it or a component is null take no part, and a shorter
    one counts as ending in zeros.  None if no vector is left.
    """
    rows = vectors.where(is_finite(F.col("vector"))).select("vector")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    fit = saved(rows.select(padded.alias("vector")).distinct(), "distinct-vectors")
    middle = fit.select(Summarizer.mean(array_to_vector("vector"))).first()[0].toArray()
    shift = np.round(middle).astype(np.int64)
    moments = _exact_moments(fit, shift)
    n, sums = moments[0, 0], moments[0, 1:]
    # Centred on the nearest whole numbers, then exactly by what is left of the sums.
    covariance = (n * moments[1:, 1:] - np.outer(sums, sums)).astype(np.longdouble) / np.longdouble(n) ** 2
    values, found = symmetric_eigenvectors(covariance)
    total = np.trace(covariance)
    values = np.where(values > total * width * np.finfo(np.float64).eps, values, 0)[:components]
    model = Whitening(n, [int(s) + n * int(m) for s, m in zip(sums, shift)], found[:, :components].astype(np.float64),
                      values.astype(np.float64), (values / (total or 1)).astype(np.float64))
    varied = np.flatnonzero(model.variances).tolist()
    if varied:
        whitened = whiten(fit, model)
        pairs = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i in varied for j in varied if i <= j]
        model.identity_error = max(whitened.agg(*pairs).first())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add to every usable row its whitened vector.

    Rows without a usable ``vector`` go.  Adds ``whitened`` (an array with one
    value per component, null where the component has no variance) and
    ``deviation`` (the squared distance from the mean times the squared number
    of distinct vectors, exact).  Columns of these names are replaced.
    """
    results = ("vector", "whitened", "deviation")
    others = [f for f in vectors.schema if f.name not in results]
    width, scale = len(model.sums), np.where(model.variances > 0, np.sqrt(model.variances), np.nan)

    def run(batches):
        largest = max(map(abs, model.sums))
        for batch in batches:
            points = matrix(batch.column("vector"), width, np.int64)
            values = (points - model.mean) @ model.components / scale
            fits = width * (int(np.abs(points).max(initial=0)) * model.n + largest) ** 2 < 2**63
            points = points if fits else points.astype(object)
            squares = ((points * model.n - np.array(model.sums, points.dtype)) ** 2).sum(axis=1)
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True)),
                 pa.array(squares.tolist(), TOTAL)], [*(f.name for f in others), *results[1:]])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    usable = vectors.where(is_finite(F.col("vector"))).select(*(f"`{f.name}`" for f in others), "vector")
    return usable.mapInArrow(run, fields + "whitened array<double>, deviation decimal(38,0)")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components, one row each, with the fit's own quality figures.

    Components are scaled to whole numbers of 1/256.  ``deviation`` is null
    where it exceeds a bigint.
    """
    rows = read_table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding")))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"))
