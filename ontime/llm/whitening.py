"""Whiten vectors: rotate and scale them so that their components are uncorrelated with variance 1.

The covariance comes from variances alone. For two dimensions a and b,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, so one sum of squares for every
dimension and for every sum of two dimensions gives the whole matrix. Vectors
hold whole numbers and are centred before they are squared, so all sums are
exact, whatever the mean and however the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StructField, StructType

from ontime.llm.durable import written

_SAFE = 1 << 62


class Whitener(NamedTuple):
    """A fitted transformation of vectors with ``len(centre)`` dimensions."""

    n: int  #: distinct vectors it was fitted to
    centre: list[int]  #: whole part of each dimension's mean
    rest: list[int]  #: n times the mean, less n times the centre
    components: np.ndarray  #: unit eigenvectors in columns, by falling eigenvalue
    eigenvalues: np.ndarray  #: variance along each of them
    explained: np.ndarray  #: that variance as a share of the total


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 16) -> tuple[Whitener, DataFrame]:
    """Fit to every distinct vector once; returns the model and the table of distinct vectors.

    ``vector_col`` is an array of 64-bit integers. NULL vectors take no part.
    All must have one length; where they differ, the most frequent length counts
    (the longer of two) and the others take no part. Directions in which the
    vectors don't vary have no scale and are left out, so fewer than
    ``components`` may come out, and none from an empty table.
    """
    rows = vectors.select(F.col(vector_col).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.col("count").desc(), F.col("d").desc()).first()
    d = lengths["d"] if lengths else 0
    distinct = written(rows.where(F.size("x") == d).distinct(), "distinct-vectors")
    n = distinct.count()
    if not n or not d:
        return Whitener(n, [0] * d, [0] * d, np.zeros((d, 0)), np.zeros(0), np.zeros(0)), distinct
    sums = _totals(distinct, lambda x: x, d)
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]

    # The squares of n * x - S, summed over all rows, from those of x less the centre.
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    squares = dict(zip(pairs, _totals(distinct, _pair_sums(centre), len(pairs), squared=True)))
    exact = {
        (i, j): n * n * q - n * (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), q in squares.items()
    }
    covariance = np.empty((d, d))
    for (i, j), q in exact.items():
        covariance[i, j] = covariance[j, i] = q / n**3 if i == j else (q - exact[i, i] - exact[j, j]) / (2 * n**3)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(components, int((values > max(values[0], 0) * d * np.finfo(float).eps).sum()))
    model = Whitener(n, centre, rest, axes[:, :k], values[:k], values[:k] / np.trace(covariance))
    return model, distinct


def identity_error(model: Whitener, distinct: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest entry of the difference."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = _whitened(model, _matrix(batch.column("x")) - np.array(model.centre))
            sums = np.concatenate([z.sum(0), (z.T @ z).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "total"])

    found = distinct.select("x").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total"))
    sums = np.array([total for _, total in sorted(map(tuple, found.collect()))]) / model.n
    mean, second = sums[:k], sums[k:].reshape(k, k)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(k)).max())


def whiten(
    vectors: DataFrame, model: Whitener, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """Project every vector: one row per vector and component.

    Returns ``id_col``, ``component`` from 1, ``deviation`` (the squared
    distance between n times the vector and the sum of all n, exact),
    ``whitened`` and ``explained``. Repeated rows are all returned; NULL vectors
    and those of another length than the model's are not.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(F.size("x") == len(model.centre))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("component", IntegerType())])
    schema.add(StructField("deviation", DecimalType(38, 0)))
    schema.add(StructField("whitened", DoubleType())).add(StructField("explained", DoubleType()))
    return rows.where("x is not null").mapInArrow(_projector(model), schema).withColumnRenamed("id", id_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _whitened(model: Whitener, centred: np.ndarray) -> np.ndarray:
    return (centred - np.array(model.rest) / model.n) @ (model.components / np.sqrt(model.eigenvalues))


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0


def _pair_sums(centre: list[int]) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
    def blocks(x: np.ndarray) -> Iterator[np.ndarray]:
        y = x - np.array(centre)
        for i in range(y.shape[1]):
            yield np.concatenate([y[:, i : i + 1], y[:, i : i + 1] + y[:, i + 1 :]], axis=1)

    return blocks


def _totals(distinct: DataFrame, values: Callable, width: int, squared: bool = False) -> list[int]:
    """Exact column sums, or sums of squares, of what ``values`` makes of the vectors."""
    number = pa.decimal128(38, 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * width
        for batch in batches:
            made, at = values(_matrix(batch.column("x"))), 0
            for block in [made] if isinstance(made, np.ndarray) else made:
                largest = _largest(block)
                # Python's whole numbers take over where 64 bits might not hold the sum.
                if (largest**2 if squared else largest) * max(len(block), 1) >= _SAFE:
                    block = block.astype(object)
                for column in ((block * block) if squared else block).sum(0).tolist():
                    totals[at] += column
                    at += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(totals, number)], ["place", "total"])

    found = distinct.select("x").mapInArrow(add, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total"))
    return [int(total) for _, total in sorted(map(tuple, found.collect()))]


def _projector(model: Whitener) -> Callable:
    k = len(model.eigenvalues)
    names = ["id", "component", "deviation", "whitened", "explained"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _matrix(batch.column("x")) - np.array(model.centre)
            if (_largest(centred) + 1) ** 2 * model.n**2 * max(centred.shape[1], 1) >= _SAFE:
                distance = model.n * centred.astype(object) - np.array(model.rest, object)
            else:
                distance = model.n * centred - np.array(model.rest)
            deviation = pa.array([int(v) for v in (distance * distance).sum(1)], pa.decimal128(38, 0))
            rows = pa.array(np.repeat(np.arange(len(centred)), k))
            columns = [
                batch.column("id").take(rows),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(centred))),
                deviation.take(rows),
                pa.array(_whitened(model, centred).ravel()),
                pa.array(np.tile(model.explained, len(centred))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return project
