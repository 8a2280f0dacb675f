"""Vectors of Arrow batches as matrices, and statistics of each dimension, for the embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that hold ``dimensions`` finite numbers, and these as a matrix.

    Integers stay 64-bit integers, other numbers become doubles.
    """
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(sizes == dimensions)
    if not dimensions or not len(at):
        return at[:0], np.zeros((0, dimensions))
    entries = column.take(pa.array(at)).flatten()
    known = entries.is_valid().to_numpy(zero_copy_only=False)
    if pa.types.is_integer(entries.type):
        numbers = pc.fill_null(entries, 0).cast(pa.int64()).to_numpy()
    else:
        numbers = entries.cast(pa.float64()).to_numpy(zero_copy_only=False)
        known = known & np.isfinite(numbers)
    whole = known.reshape(-1, dimensions).all(axis=1)
    return at[whole], numbers.reshape(-1, dimensions)[whole]


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the longer of equals; 0 without vectors."""
    sizes = vectors.select(F.size(vector_col).alias("length")).filter("length > 0").groupBy("length").count()
    row = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0


def has_integers(vectors: DataFrame, vector_col: str) -> bool:
    return isinstance(vectors.schema[vector_col].dataType.elementType, T.IntegralType)


def dimension_statistics(vectors: DataFrame, vector_col: str, dimensions: int) -> dict[str, np.ndarray]:
    """``n``, ``total``, ``low`` and ``high`` of each dimension over all finite vectors of that length.

    Totals of integers are exact. The result is as long as a vector; without vectors it is empty.
    """
    kind = "long" if has_integers(vectors, vector_col) else "double"
    names = ["dimension", "n", "total", "low", "high"]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, parts = 0, []
        for batch in batches:
            _, matrix = finite_vectors(batch.column(0), dimensions)
            if len(matrix):
                count += len(matrix)
                parts = [np.stack([matrix.sum(axis=0), matrix.min(axis=0), matrix.max(axis=0)]), *parts]
                total, low, high = zip(*parts)
                parts = [np.stack([np.sum(total, axis=0), np.min(low, axis=0), np.max(high, axis=0)])]
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(np.full(dimensions, count)),
                                              *map(pa.array, parts[0])], names=names)

    found = (vectors.select(vector_col).mapInArrow(partial, f"dimension int, n long, total {kind}, low {kind}, high {kind}")
             .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")))
    table = found.toArrow().sort_by("dimension")
    return {name: table.column(name).to_numpy() for name in names[1:]}
