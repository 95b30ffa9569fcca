"""Vectors as whole numbers, so that distances are exact and sums do not depend on their order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corpusforge.session import ship_package

# Squared distances of vectors within these limits fit 64 bits.
LARGEST = 1 << 27


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of a column without nulls, all of ``width`` numbers, as rows of 64-bit numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def lists(rows: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.Array:
    """The inverse of :func:`matrix`."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def whole_vectors(rows: DataFrame, vector: str, width: int, scale: int, *others: str) -> DataFrame:
    """The columns ``others`` with ``components``, the floor of ``scale`` times each number of ``vector``.

    Rows stay if their vector has exactly ``width`` numbers, none null or
    non-finite, and no component beyond ``LARGEST``.
    """
    ship_package(rows.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(len(others))
            batch = batch.filter(pa.array(vectors.value_lengths().fill_null(-1).to_numpy() == width))
            # A null number becomes one that is not finite.
            numbers = batch.column(len(others)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            scaled = np.floor(numbers.astype(np.float64) * scale)
            kept = (np.abs(scaled) <= LARGEST).all(axis=1)
            columns = [c.filter(pa.array(kept)) for c in batch.columns[: len(others)]]
            yield pa.RecordBatch.from_arrays([*columns, lists(scaled[kept].astype(np.int32))], [*others, "components"])

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others]
    return rows.select(*others, vector).mapInArrow(convert, ", ".join([*kinds, "components array<int>"]))
