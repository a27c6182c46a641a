"""Whitening of embeddings: their leading principal components, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.staging import staged
from .spectrum import leading_components

STEPS = 64  # an entry's whole steps: it is rounded down to a multiple of 1 / STEPS
OFFSET = 1_000_000
_LARGEST = 2.0**62


def _rows_of(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of a batch as a matrix. None is null, and all have ``width`` entries."""
    at = column.offsets.to_numpy()
    return column.values.to_numpy()[at[0] : at[-1]].reshape(-1, width)


def stepped(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps from ``OFFSET``.

    Left out are vectors that are null, have a null, non-finite or, in steps, not representable entry, or have
    another number of entries than most.
    """

    def fit(entry):
        value = F.floor(entry.cast("double") * STEPS)
        return F.when(F.abs(entry.cast("double") * STEPS) < _LARGEST, value.cast("long") + OFFSET)

    vectors = embeddings.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, fit).alias("x"))
    rows = staged(vectors.where(F.forall("x", lambda v: v.isNotNull())))
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == F.lit(usual["width"] if usual else 0))


class _Centre:
    """The mean of the fitted vectors, as whole and fractional parts, so that taking it away costs no digits."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.whole = np.array([s // n for s in sums], np.int64)
        self.part = np.array([s % n / n for s in sums])

    def away_from(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector, the exact sum of (n x - S)^2."""
        largest = float(np.abs(self.away_from(x)).max(initial=0.0)) + 1
        if max(self.n * float(np.abs(x).max(initial=0)), (self.n * largest) ** 2 * x.shape[1]) < _LARGEST:
            off = x * self.n - np.array(self.sums, np.int64)
            return (off * off).sum(1).tolist()
        off = x.astype(object) * self.n - np.array(self.sums, object)
        return (off * off).sum(1).tolist()


def _second_moments(vectors: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The covariance of ``centred`` vectors. Each task sums up its own products before they are exchanged."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            z = centred(_rows_of(batch.column(0), width))
            total = total + z.T @ z
        if np.ndim(total):
            place = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    found = vectors.select("x").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    side = round(len(found) ** 0.5)
    return np.array([v for _, v in sorted(map(tuple, found))]).reshape(side, side) / n


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Each vector on the leading components of all vectors, in units of their standard deviation.

    Entries are first rounded down to whole 64ths, x. Means and covariance are those of the distinct vectors,
    so that copies weigh nothing. Components are numbered from 1 by falling variance; there are as many as
    have any, ``components`` at most.

    Returns a row for each vector and component: ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation``
    (the exact sum over all entries of (n x - S)^2, with S the entry's sum over the distinct vectors; null where
    it has more than 38 digits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null, hold a null, NaN or infinite entry, or have another length than most are left out.
    Rows that repeat an id all return. Where no two vectors differ there are no components and no rows.

    Spark sums up the covariance; only it, with the square of a vector's length, reaches the driver.
    """
    id_type = embeddings.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("vec_id", id_type),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.DecimalType(38, 0)),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    rows = stepped(embeddings, id_col, vector_col)
    distinct = staged(rows.select("x").distinct())
    n = distinct.count()
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)"))).collect()
    if n == 0 or not sums:
        return embeddings.sparkSession.createDataFrame([], schema)
    width, centre = len(sums), _Centre(n, [int(s) for _, s in sorted(map(tuple, sums))])
    covariance = _second_moments(distinct, width, centre.away_from, n)
    variances, vectors = leading_components(covariance, components)
    k = len(variances)
    if k == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    onto = vectors / np.sqrt(variances)
    explained = variances / np.trace(covariance)
    error = float(np.abs(_second_moments(distinct, width, lambda x: centre.away_from(x) @ onto, n) - np.eye(k)).max())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows_of(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), k)
            far = [d if d < 10**38 else None for d in centre.deviations(x)]
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array([None if d is None else Decimal(d) for d in far], pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array((centre.away_from(x) @ onto).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.select("vec_id", "x").mapInArrow(placed, schema)
