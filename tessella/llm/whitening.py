"""Whitening of embeddings: leading principal components with unit variance.

The centred vectors are never multiplied with each other, which would square their
condition: each task reduces its rows to a triangular factor by blockwise QR,
and the factors are stacked and reduced again until one of the vectors' own width is
left. Its singular values and vectors give the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.bidiagonal import singular_pairs
from tessella.session import materialize

COMPONENTS = 8
_BLOCK_BYTES = 1 << 23    # of vectors as doubles, reduced at once
_MERGING_TASKS = 16
#: A component with less than this share of the largest one's variance is rounding error, and has no direction.
_LEAST_SHARE = 1e-24


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with sums ``sums``; ``directions`` (columns) scale to unit variance; ``explained`` shares of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def usable(vector: str | Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def _blocks(batches):
    """Each task's vectors as matrices of bounded size."""
    for batch in batches:
        vectors = batch.column("vector")
        width = len(vectors[0]) if len(vectors) else 1
        step = max(1, _BLOCK_BYTES // (8 * width))
        for at in range(0, len(vectors), step):
            part = vectors.slice(at, step)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _rows(matrix: np.ndarray) -> pa.RecordBatch:
    flat = pa.array(matrix.ravel())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), flat)], ["vector"])


def _totals(batches):
    total = sum(block.sum(axis=0) for block in _blocks(batches))
    if np.ndim(total):
        yield _rows(total[None])


def _triangle(batches, mean: np.ndarray | float = 0.0):
    """The triangular QR factor of a task's rows less ``mean``, as rows again."""
    factor = None
    for block in _blocks(batches):
        centred = block - mean
        factor = np.linalg.qr(centred if factor is None else np.concatenate((factor, centred)), mode="r")
    if factor is not None:
        yield _rows(factor)


def _added(rows: DataFrame) -> np.ndarray:
    """The sum of all vectors in ``rows``."""
    sums = rows.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return sums.column("value").to_numpy()[np.argsort(sums.column("at").to_numpy())]


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of all vectors in ``rows`` (``vector``, usable and of one width); None without rows."""
    vectors = rows.select("vector")
    n = vectors.count()
    if not n:
        return None
    kind = vectors.schema["vector"].dataType.simpleString()
    sums = _added(vectors.mapInArrow(_totals, f"vector {kind}"))
    mean = sums / n
    factors = (vectors.mapInArrow(lambda batches: _triangle(batches, mean), "vector array<double>")
               .repartition(_MERGING_TASKS).mapInArrow(_triangle, "vector array<double>")
               .repartition(1).mapInArrow(_triangle, "vector array<double>").toArrow().column("vector"))
    square = np.zeros((len(mean), len(mean)))
    for at, row in enumerate(factors.to_pylist()):
        square[at] = row
    squares, directions = singular_pairs(square, components)
    kept = squares > _LEAST_SHARE * squares.max(initial=0.0)
    # One sign for each direction, so that reruns agree: its largest entry is positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    return Whitening(n, sums, directions[:, kept] * np.sqrt(n / squares[kept]), squares[kept] / (square ** 2).sum())


def _measure(vectors: pa.Array, model: Whitening) -> pa.Array:
    """Distance from the mean (squared, times n squared) and whitened coordinates."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    apart = model.n * x - model.sums
    if x.dtype.kind == "i" and len(x) and x.shape[1] * float(np.abs(apart).max()) ** 2 >= 2.0 ** 63:
        totals = [sum(int(v) ** 2 for v in row) for row in apart]
        deviation = pa.array([t if t < 1 << 63 else None for t in totals], pa.int64())
    else:
        deviation = pa.array((apart ** 2).sum(axis=1))
    white = (x - model.sums / model.n) @ model.directions
    return pa.StructArray.from_arrays([deviation, _rows(white).column(0)], ["deviation", "whitened"])


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of the vectors in ``rows`` (``vec_id``, ``vector``: an array of numbers).

    Returns a row per vector and component, numbered by falling variance: ``vec_id``,
    ``component``, ``n`` (vectors), ``deviation`` (squared distance of n times the
    vector from the sum of all; exact for whole numbers, null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (the largest difference between the covariance of ``whitened``, measured over all rows, and the identity). Vectors that are
    null, empty, or hold null or non-finite entries are left out, and so are
    those of another width than most. Repeated rows all count. Components
    without variance have no rows, so equal vectors or an empty table give none.
    Other columns are ignored.
    """
    spark = rows.sparkSession
    whole = rows.schema["vector"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    number = "bigint" if whole else "double"
    kept = materialize(rows.where(usable("vector")).select("vec_id", F.col("vector").cast(f"array<{number}>").alias("vector")), "vectors")
    width = kept.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation {number}, "
              "whitened double, explained double, identity_error double")
    kept = kept.where(F.size("vector") == width[0]) if width else kept
    model = fit_whitening(kept, components)
    if model is None or not len(model.explained):
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(model)
    measure = F.arrow_udf(lambda vectors: _measure(vectors, shared.value), f"deviation {number}, whitened array<double>")
    white = materialize(kept.select("vec_id", measure("vector").alias("m")).select("vec_id", "m.*"), "whitened-vectors")

    def products(batches):
        total = sum(block.T @ block for block in _blocks(batches))
        if np.ndim(total):
            yield _rows(total.reshape(1, -1))
    covariance = _added(white.select(F.col("whitened").alias("vector")).mapInArrow(products, "vector array<double>")) / model.n
    error = float(np.abs(covariance - np.eye(len(model.explained)).ravel()).max())
    explained = F.array(*(F.lit(float(v)) for v in model.explained))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
