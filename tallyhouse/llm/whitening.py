"""Embeddings turned to uncorrelated components of equal variance.

Two passes over the stored vectors add up their means and then their covariance,
centred before multiplying.  The covariance has one row and column per dimension,
so it fits on the driver whatever the number of vectors.  Its eigenvectors are
solved in single precision and refined in double (see ``eigen``).  A third pass
projects every vector on the leading ones and measures how far the result's
covariance is from the identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.executors import ship_by_value
from tallyhouse.llm import vectors
from tallyhouse.llm.eigen import eigen
from tallyhouse.llm.storage import stored
from tallyhouse.sources.tables import read_table

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8

ship_by_value(__name__)
ship_by_value(vectors.__name__)


class Whitening(NamedTuple):
    """What the vectors were whitened with, and how well that worked."""

    count: int
    explained: np.ndarray  # share of the total variance per component
    identity_error: float | None  # largest difference between the result's covariance and the identity


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of the arrays ``parts``, place by place."""
    places = parts.select(F.posexplode("parts").alias("place", "part")).groupBy("place").agg(F.sum("part"))
    return np.array([total for _, total in sorted(map(tuple, places.collect()))])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and their sum per dimension."""
    for batch in batches:
        found = vectors.to_matrix(batch["components"])
        total = np.concatenate([[len(found)], found.sum(axis=0)])
        yield pa.record_batch({"parts": vectors.to_lists(total[None], pa.int64())})


def _centred(components: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times each vector's difference from the mean, in whole numbers."""
    return components * count - sums


def _products(count: int, sums: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = _centred(vectors.to_matrix(batch["components"]), count, sums) / count
            total += centred.T @ centred
        yield pa.record_batch({"parts": vectors.to_lists(total.reshape(1, -1), pa.float64())})

    return run


def _projected(count: int, sums: np.ndarray, axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's deviation and whitened components, then one row with the components' summed values and products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(axes.shape[1] * (axes.shape[1] + 1))
        schema = pa.schema([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64())), ("parts", pa.list_(pa.float64()))])
        for batch in batches:
            centred = _centred(vectors.to_matrix(batch["components"]), count, sums)
            whitened = centred / count @ axes
            total += np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            arrays = [pa.array((centred**2).sum(axis=1), mask=~fits), vectors.to_lists(whitened, pa.float64()), pa.nulls(len(fits), schema.field("parts").type)]
            yield pa.RecordBatch.from_arrays([batch["kept"], *arrays], schema=schema.insert(0, batch.schema.field("kept")))
            kept = batch.schema.field("kept")
        if total.any():
            arrays = [pa.nulls(1, kept.type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.float64())), vectors.to_lists(total[None], pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema.insert(0, kept))

    return run


def whiten(rows: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """Whitened components of all vectors, the leading ones first.

    ``rows`` have ``vec_id``, ``embedding`` and any other columns.  The result has
    all but the embedding as the struct ``kept``, the array ``whitened`` and
    ``deviation``, the exact squared length of count times the difference from the
    mean (NULL beyond 64 bits).  Vectors are fitted as floor(1024 * c) + 100000.

    Vectors that are NULL, empty or not finite, or of another length than that of
    the smallest id, are left out; without any others there are no rows.  Repeated
    rows count each.  Components without variance, such as all of a single vector,
    are 0 for every row and do not enter the identity error.
    """
    others = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != "embedding"))
    state = stored(
        vectors.usable_vectors(rows, "embedding").select(others.alias("kept"), vectors.whole_numbers("embedding", SCALE, SHIFT).alias("components")),
        "whole-vectors",
    )
    kept = state.schema["kept"].dataType.simpleString()
    result = f"kept {kept}, deviation bigint, whitened array<double>, parts array<double>"
    totals = _added(state.select("components").mapInArrow(_totals, "parts array<bigint>"))
    if not totals.size:
        return rows.sparkSession.createDataFrame([], result).drop("parts"), Whitening(0, np.empty(0), None)
    count, sums = int(totals[0]), totals[1:]
    products = _added(state.select("components").mapInArrow(_products(count, sums), "parts array<double>"))
    covariance = products.reshape(len(sums), -1) / count
    values, axes = eigen((covariance + covariance.T) / 2)
    values, axes = values[:components], axes[:, :components]
    varied = values > 1e-12 * max(np.trace(covariance), 1e-300)
    axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), 0)
    done = stored(state.mapInArrow(_projected(count, sums, axes), result), "whitened-vectors")
    identity_error = None
    if varied.any():
        found = _added(done.where("parts is not null").select("parts")) / count
        means, squares = found[: len(values)], found[len(values) :].reshape(len(values), -1)
        identity_error = float(np.abs(squares - np.outer(means, means) - np.diag(varied.astype(float))).max())
    explained = values / np.trace(covariance) if varied.any() else np.zeros(len(values))
    return done.where("whitened is not null").drop("parts"), Whitening(count, explained, identity_error)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and leading component, with the component's share of variance."""
    rows, fitted = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    shares = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return rows.select("kept.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"),
    )
