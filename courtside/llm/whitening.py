"""Whitening of embeddings: uncorrelated components of unit variance.

One pass sums the vectors, a second the products of their distances from the mean, so a large common
offset costs no precision. Spark adds up one partial matrix per task; the driver gets the covariance,
whose size depends on the vectors' length alone, and finds its leading components. These are broadcast
to project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.eigen import EPS, leading_eigenvectors
from courtside.llm.vectors import common_length, dimension_statistics, finite_vectors
from courtside.sources.tables import read_table


@dataclass
class Whitening:
    """A fitted projection: ``columns`` are the components, each over the root of its eigenvalue."""

    n: int
    total: np.ndarray
    columns: np.ndarray
    explained: np.ndarray

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Distances from the mean; of integers, rounded once."""
        return self.scaled(matrix) / self.n if matrix.dtype == np.int64 else matrix - self.total / self.n

    def scaled(self, matrix: np.ndarray) -> np.ndarray:
        """``n`` times the distances from the mean. Both terms stay small next to a common offset."""
        pivot = self.total // self.n
        return self.n * (matrix - pivot) - (self.total - self.n * pivot)


def _summed_products(vectors: DataFrame, vector_col: str, dimensions: int, size: int, shared) -> np.ndarray:
    """Sum of the outer products of all centred (and projected) vectors with themselves, by ``size`` rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, np.zeros((size, size))
        for batch in batches:
            rows = model.centred(finite_vectors(batch.column(0), dimensions)[1])
            rows = rows if model.columns is None else rows @ model.columns
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    parts = vectors.select(vector_col).mapInArrow(partial, "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "cell")).groupBy("i", "j").agg(F.sum("cell").alias("cell")).toArrow()
    matrix = np.zeros((size, size))
    matrix[cells.column("i").to_numpy(), cells.column("j").to_numpy()] = cells.column("cell").to_numpy()
    return matrix


def fit_whitening(vectors: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """The leading components of all finite vectors; None if there are none.

    Components without variance beyond rounding are left out.
    """
    spark, dimensions = vectors.sparkSession, common_length(vectors, vector_col)
    known = dimension_statistics(vectors, vector_col, dimensions)
    if not len(known["n"]):
        return None
    model = Whitening(int(known["n"][0]), known["total"], None, None)
    covariance = _summed_products(vectors, vector_col, dimensions, dimensions, spark.sparkContext.broadcast(model)) / model.n
    values, columns = leading_eigenvectors(covariance, components)
    real = values > dimensions * EPS * max(values[0], 0)
    return Whitening(model.n, model.total, columns[:, real] / np.sqrt(values[real]), values[real] / np.trace(covariance))


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Each vector projected on the leading components, one row per vector and component.

    Columns: ``id_col``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit),
    ``deviation`` (of integer vectors: the squared distance from the mean times ``n`` squared, exact;
    null beyond a long), ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (the largest entry by which the covariance of all results differs from the identity).

    Vectors that are null, hold null or non-finite numbers, or have another length than most are
    left out, and so are components without variance: equal vectors, or a single one, give no rows,
    as does an empty table. Repeated rows and null ids are vectors like any other. Other columns are
    ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("deviation", T.LongType()), T.StructField("values", T.ArrayType(T.DoubleType()))])
    model = fit_whitening(vectors, vector_col, components)
    if model is None or not len(model.explained):
        model = Whitening(1, np.zeros(1), np.zeros((1, 0)), np.zeros(0))
        vectors = vectors.limit(0)
    dimensions, count = model.columns.shape
    shared = spark.sparkContext.broadcast(model)
    error = 0.0
    if count:
        error = float(np.abs(_summed_products(vectors, vector_col, dimensions, count, shared) / model.n - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            at, matrix = finite_vectors(batch.column("vector"), dimensions)
            scaled = model.scaled(matrix)
            fits = (scaled.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 62
            exact = (scaled * scaled).sum(axis=1) if matrix.dtype == np.int64 else np.zeros(len(at), np.int64)
            values = model.centred(matrix) @ model.columns
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), pa.array(exact, mask=~fits | (matrix.dtype != np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * count), pa.array(values.ravel()))],
                names=["id", "deviation", "values"])

    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInArrow(project, schema)
    return rows.select("id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``embeddings`` table whitened, from entries in steps of 1/64 above a common offset."""
    steps = F.transform("embedding", lambda entry: F.when(
        ~F.isnan(entry) & (F.abs(entry) < float("inf")), (F.floor(entry.cast("double") * 64) + 1_000_000).cast("long")))
    return whitened_vectors(read_table(spark, root, "embeddings").select("vec_id", steps.alias("embedding")))
