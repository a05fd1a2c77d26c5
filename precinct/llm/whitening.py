"""Whiten vectors: project them on their principal directions, each scaled to
variance one.

Spark reduces the centred rows to one small triangle by QR, block by block and
then in two merging steps.  The driver only sees that triangle and the sums per
dimension.  Nothing is squared before it is centred, so a common offset of all
vectors costs no precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.bidiagonal import right_directions
from precinct.session import materialize

MERGING_TASKS = 64
_LARGEST = float(2 ** 40)

SCHEMA = ("id {}, component int, n bigint, deviation bigint, whitened double, "
          "explained double, identity_error double")


def fixed_point(vector, scale: int = 1024, offset: int = 100_000):
    """Entries as whole numbers ``floor(scale * entry) + offset``; null for a
    vector that is null or holds a null, a non-finite entry or one that takes
    more than 40 bits."""
    scaled = lambda c: F.floor(c.cast("double") * scale)
    usable = F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c.cast("double") * scale) < _LARGEST), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: scaled(c) + offset))


def _matrix(column) -> np.ndarray:
    """A row for each list of an Arrow column of lists of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Rows, and exact sums per dimension."""
    def partial(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))),
                     pa.array(x.sum(axis=0))], names=["at", "n", "total"])
    found = (vectors.select("x").mapInArrow(partial, "at bigint, n bigint, total bigint")
             .groupBy("at").agg(F.sum("n").alias("n"),
                                F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
             .orderBy("at").collect())
    return (found[0]["n"], [int(row["total"]) for row in found]) if found else (0, [])


class _Centre:
    """Subtracts the mean of whole numbers without losing its fraction."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(n * x - sum)`` squared; null beyond a bigint."""
        fits = (self(x) ** 2).sum(axis=1) * float(self.n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
        apart = np.where(fits[:, None], x - self.whole, 0) * self.n - self.rest
        return pa.array((apart ** 2).sum(axis=1), mask=~fits)


def _triangle(vectors: DataFrame, centre: _Centre) -> np.ndarray:
    """R of the QR decomposition of all centred rows."""
    def reduce(read):
        def run(batches):
            r = None
            for batch in batches:
                if batch.num_rows:
                    block = read(batch.column(0))
                    r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
            if r is not None:
                yield pa.RecordBatch.from_arrays([pa.array(list(r))], names=["r"])
        return run
    merge = reduce(_matrix)
    rows = vectors.select("x").mapInArrow(reduce(lambda x: centre(_matrix(x))), "r array<double>")
    for tasks in (MERGING_TASKS, 1):
        rows = rows.repartition(tasks).mapInArrow(merge, "r array<double>")
    r = np.array([row["r"] for row in rows.collect()])
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def _project(vectors: DataFrame, centre: _Centre, directions: np.ndarray) -> DataFrame:
    def project(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), centre.deviation(x), pa.array(list(centre(x) @ directions))],
                    names=["id", "deviation", "z"])
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"id {kind}, deviation bigint, z array<double>")


def _identity_error(projected: DataFrame, n: int, used: np.ndarray) -> float:
    """The largest difference between the covariance of ``z`` and the identity."""
    def products(batches):
        for batch in batches:
            if batch.num_rows:
                z = _matrix(batch.column("z"))
                sums = np.append((z.T @ z).ravel(), z.sum(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)],
                                                 names=["at", "total"])
    rows = (projected.select("z").mapInArrow(products, "at bigint, total double")
            .groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect())
    total, k = np.array([row["total"] for row in rows]) / n, len(used)
    covariance = total[:k * k].reshape(k, k) - np.outer(total[k * k:], total[k * k:])
    return float(np.abs(covariance - np.eye(k))[np.ix_(used, used)].max(initial=0.0))


def whiten(vectors: DataFrame, vector, id_col: str = "vec_id", components: int = 8) -> DataFrame:
    """A row for each vector and each of the first ``components`` directions of
    largest variance.

    ``vector`` is a column of arrays of whole numbers (see ``fixed_point``).
    Rows where it is null are left out, as are vectors of another length than
    most (of equally frequent lengths, the longest counts); equal rows all
    stay.  ``component`` counts from 1.  ``whitened`` has mean 0 and variance 1
    over all vectors, ``explained`` is the direction's share of the variance,
    and ``identity_error`` is how far the covariance of all ``whitened`` values
    is from the identity.  ``deviation`` is the squared distance from the mean
    times n squared, exactly, or null where that exceeds a bigint.  Where the
    vectors vary in fewer directions, the remaining components have a null
    ``whitened`` and explain nothing.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("x")).filter("x is not null")
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = next((row["size"] for row in lengths.take(1)), 0)
    rows = rows.filter(F.size("x") == size)
    n, sums = _sums(rows) if size else (0, [])
    if not n:
        return spark.createDataFrame([], SCHEMA.format(kind)).withColumnRenamed("id", id_col)
    centre = _Centre(n, sums)
    r = _triangle(rows, centre)
    squares, directions = right_directions(r, components)
    total = (r ** 2).sum()
    used = squares > total * 1e-20
    scales = np.where(used, np.sqrt(n / np.where(used, squares, 1)), 0)
    projected = materialize(_project(rows, centre, directions * scales), "whitened")
    error = _identity_error(projected, n, used)
    share = [float(s / total) if u else 0.0 for s, u in zip(squares, used)]
    one = lambda i: F.struct(
        F.lit(i + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), F.col("deviation"),
        (F.col("z")[i] if used[i] else F.lit(None).cast("double")).alias("whitened"),
        F.lit(share[i]).alias("explained"), F.lit(error).alias("identity_error"))
    return projected.select(F.col("id").alias(id_col), F.inline(F.array(*map(one, range(len(used))))))
