"""Whitening of embeddings: project them on their main directions, each with variance 1.

The covariance is summed over the whole table by Spark.  Its eigenvectors start
from a fast single-precision solution, which is then refined by matrix products
in the highest precision that numpy has, until it is exact to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.frames import stored
from lakeshelf.plans.inputs import read_table

COMPONENTS = 8
#: Partial sums are first merged in so many groups, then as a whole.
MERGE_GROUPS = 64
ROWS_AT_ONCE = 4096
_FITS_LONG = 2.0**62


def refined_eigenvectors(matrix: np.ndarray, most_rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Each round corrects all vectors at once by matrix products, after Ogita and
    Aishima, and squares the error.  Where eigenvalues lie too close together for
    that, the vectors are parted by solving the small problem that they span.
    """
    exact = np.asarray(matrix, np.longdouble)
    scale = np.abs(exact).max(initial=0)
    if not scale > 0:
        return np.zeros(len(exact)), np.eye(len(exact))
    exact = exact / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    size = np.sqrt((exact**2).sum())
    for _ in range(most_rounds):
        lack = np.eye(len(exact), dtype=np.longdouble) - vectors.T @ vectors
        product = vectors.T @ exact @ vectors
        # Rounding makes it slightly lopsided, which small gaps would turn into vectors that are not at right angles.
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(lack))
        rest = product - np.diag(values)
        close = 2 * (np.sqrt((rest**2).sum()) + size * np.sqrt((lack**2).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        correction = np.where(apart, (product + values * lack) / np.where(apart, gaps, 1), lack / 2)
        vectors = vectors + vectors @ correction
        order = np.argsort(-values)
        vectors, values = vectors[:, order], values[order]
        for own in np.split(np.arange(len(values)), np.flatnonzero(np.diff(-values) > close) + 1):
            if len(own) > 1:
                part = vectors[:, own]
                small = part.T @ (exact @ part - part * values[own].mean())
                spread = np.abs(small).max()
                if spread > 0:
                    vectors[:, own] = part @ np.linalg.eigh(-(small / spread).astype(float))[1]
        if np.abs(correction).max() < 1e-17 * len(values):
            break
    return (values * scale).astype(float), vectors.astype(float)


@dataclass
class Whitening:
    """What whitening needs to know of a table: row count, sums, and its main directions.

    ``center`` is the mean rounded to whole numbers, ``shift`` what is missing to
    the mean; ``directions`` has one column for each component, ``variances`` and
    ``explained`` its variance and the share of all variance.
    """

    rows: int
    sums: list[int]
    center: np.ndarray
    shift: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrices(column: pa.Array, width: int | None = None) -> Iterator[np.ndarray]:
    """Some thousand vectors at a time, the shorter ones filled up with zeros."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        part = column[start:start + ROWS_AT_ONCE]
        flat, sizes = part.flatten().to_numpy(zero_copy_only=False), np.asarray(part.value_lengths())
        matrix = np.zeros((len(part), int(sizes.max()) if width is None else width), np.int64)
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flat
        yield matrix


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.where("vector is not null and not exists(vector, x -> x is null)")


def _column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows, and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: list[int] = []
            for matrix in _matrices(batch.column(0)):
                own = matrix.sum(axis=0) if np.abs(matrix.astype(float)).max(initial=0) * len(matrix) < _FITS_LONG else matrix.astype(object).sum(axis=0)
                sums = [int(a) + int(b) for a, b in zip([*sums, *[0] * (len(own) - len(sums))], [*own, *[0] * (len(sums) - len(own))])]
            yield pa.record_batch([pa.array([-1, *range(len(sums))]), pa.array(list(map(str, [len(batch), *sums])))], ["dimension", "part"])

    parts = vectors.select("vector").mapInArrow(add, "dimension long, part string")
    found = dict(parts.groupBy("dimension").agg(F.sum(F.col("part").cast("decimal(38, 0)")).alias("sum")).collect())
    return int(found.pop(-1, 0)), [int(found[i]) for i in range(len(found))]


def _sum_of_products(vectors: DataFrame, read, width: int) -> np.ndarray:
    """Sum over all rows of the outer product of ``read(column)``'s vectors with themselves.

    Only a matrix of the vectors' width reaches the driver, row by row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for matrix in read(batch.column(0)):
                total += matrix.T @ matrix
        yield pa.record_batch([pa.array(range(width)), pa.array([row.tobytes() for row in total], pa.binary())], ["row", "part"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), float) for part in table["part"])
        return pa.table({"group": table["group"][:1], "row": table["row"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    schema = "group int, row long, part binary"
    parts = vectors.mapInArrow(add, "row long, part binary").withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    merged = parts.select("group", "row", "part").groupBy("group", "row").applyInArrow(merge, schema)
    rows = merged.withColumn("group", F.lit(0)).groupBy("group", "row").applyInArrow(merge, schema).collect()
    result = np.zeros((width, width))
    for row in rows:
        result[row["row"]] = np.frombuffer(row["part"], float)
    return result


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main directions of ``vectors`` (vector array<long>); None for a table without usable rows.

    Rows with a null take no part; shorter vectors count as filled up with zeros.
    Directions without variance are left out, so there can be fewer than ``components``.
    """
    vectors = _usable(vectors)
    rows, sums = _column_sums(vectors)
    if not rows:
        return None
    center = np.array([(2 * s + rows) // (2 * rows) for s in sums], np.int64)
    shift = np.array([(s - int(c) * rows) / rows for s, c in zip(sums, center)])

    def centered(column: pa.Array) -> Iterator[np.ndarray]:
        return ((m - center).astype(float) for m in _matrices(column, len(center)))

    covariance = _sum_of_products(vectors.select("vector"), centered, len(sums)).astype(np.longdouble) / rows - np.outer(shift, shift)
    values, directions = refined_eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = np.flatnonzero(values > total * 1e-13)[:components]
    return Whitening(rows, sums, center, shift, directions[:, kept], values[kept], values[kept] / total if total else values[kept])


def _deviations(matrix: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over the dimensions of (rows * x - sum)^2, exact; None where it exceeds 64 bits."""
    rest = np.array([s - int(c) * model.rows for s, c in zip(model.sums, model.center)], object)
    near = matrix - model.center
    high = (np.abs(near.astype(float)).max(initial=0) + 1) * model.rows
    if high * high * max(1, near.shape[1]) < _FITS_LONG:
        return ((near * model.rows - rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((near.astype(object) * model.rows - rest) ** 2).sum(axis=1)
    return [int(e) if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, whitened array<double>, deviation) for every usable row of ``vectors`` (vec_id, vector array<long>).

    ``deviation`` measures the distance from the mean in whole numbers.
    """
    schema = "vec_id long, whitened array<double>, deviation long"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        weights = own.directions / np.sqrt(own.variances)
        for batch in batches:
            found, deviations = [], []
            for matrix in _matrices(batch.column(1), len(own.center)):
                found += (((matrix - own.center) - own.shift) @ weights).tolist()
                deviations += _deviations(matrix, own)
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.float64())), pa.array(deviations, pa.int64())], ["vec_id", "whitened", "deviation"])

    return _usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(project, schema)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    width = len(model.variances)

    def read(column: pa.Array) -> Iterator[np.ndarray]:
        yield column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)

    covariance = _sum_of_products(whitened.select("whitened"), read, width) / model.rows
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def fixed_point(embedding: str, steps: int = 1024, offset: int = 100_000):
    """A vector column in whole steps, or null if a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("long") + offset))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight main directions of all embeddings, one row for each direction."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", fixed_point("embedding").alias("vector"))
    model = fit(vectors)
    found = stored(spark, whiten(vectors, model), "whitened")
    error = identity_error(found, model) if model else 0.0
    shares = F.array(*(F.lit(float(e)) for e in model.explained)) if model else F.array().cast("array<double>")
    parts = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
