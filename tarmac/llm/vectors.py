"""Shared steps of the vector operators: usable rows, Arrow matrices and pivots."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PIVOTS = 1024


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows whose vector has only finite components, as doubles; rows without an id are left out."""
    return table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of every batch, apart for each length of their vectors."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            yield int(length), batch.filter(pa.array(lengths == length))


def vector_array(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))


def draw_pivots(vectors: DataFrame, number: int, rows_per_pivot: int) -> dict[int, np.ndarray]:
    """Distinct vectors drawn by hash, about one in ``rows_per_pivot`` of all ``number`` rows, by their length.

    Larger tables get about ``MAX_PIVOTS``, which bounds what is sent to the
    tasks.  Reruns draw the same ones.  See ``pivots_of`` for lengths without any.
    """
    step = max(rows_per_pivot, -(-number // MAX_PIVOTS))
    drawn = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(step)) == 0).select("vector").distinct().collect()
    found: dict[int, list[list[float]]] = {}
    for row in sorted(drawn):
        found.setdefault(len(row["vector"]), []).append(row["vector"])
    return {length: np.array(rows, dtype=np.float64) for length, rows in found.items()}


def pivots_of(pivots: dict[int, np.ndarray], length: int) -> np.ndarray:
    """The pivots for vectors of one length; the origin if none was drawn."""
    return pivots.get(length, np.zeros((1, length)))
