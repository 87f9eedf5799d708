"""Intermediate tables in the cluster's shared folder, and column helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder and read it back.

    The folder lies under ``spark.checkpoint.dir`` (see ``session.shared_root``),
    so lost executors do not lose it.  The table reads back without the
    partitioning of ``df``: joins on it shuffle both sides anew, which lets
    adaptive execution split the partitions of frequent keys.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tarmac/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(id_column: str, folds: int = 5) -> Column:
    """True for the rows kept out of training: CRC-32 of the id's text divides by ``folds``, or no id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0, F.lit(True))


SLOT_PARTS = 64
SLOT_SCHEMA = "part int, counts binary"


def slot_counts(hashes: DataFrame, slots: int) -> np.ndarray:
    """Occurrences in each of ``slots`` equal ranges of a column of 64-bit hashes.

    ``slots`` is a power of two that fixes the size of the result, whatever the
    number of rows.  Rows may also hold lists of hashes, as little-endian bytes.
    """
    shift = np.uint64(65 - slots.bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            column = batch.column(0)
            lists = [column.to_numpy(zero_copy_only=False).view(np.uint64)] if pa.types.is_int64(column.type) else [np.frombuffer(v, np.uint64) for v in column.to_pylist()]
            for values in lists:
                total += np.bincount((values >> shift).astype(np.int64), minlength=slots)
        if total.any():
            yield pa.RecordBatch.from_pydict(slot_parts(total))

    return summed_slots(hashes.mapInArrow(count, SLOT_SCHEMA), slots)


def slot_parts(counts: np.ndarray) -> dict[str, pa.Array]:
    """The counts of one task as columns ``part`` and ``counts``, for ``summed_slots``."""
    return {"part": pa.array(range(SLOT_PARTS), pa.int32()), "counts": pa.array([part.tobytes() for part in np.split(counts, SLOT_PARTS)], pa.binary())}


def summed_slots(parts: DataFrame, slots: int) -> np.ndarray:
    """Sum of the ``slots`` counts that tasks returned in parts."""
    part = slots // SLOT_PARTS

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v, np.int64) for batch in batches for v in batch.column("counts").to_pylist())
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()]})

    result = np.zeros(slots, dtype=np.int64)
    for row in parts.groupBy("part").applyInArrow(add, SLOT_SCHEMA).collect():
        result[row["part"] * part : (row["part"] + 1) * part] = np.frombuffer(row["counts"], np.int64)
    return result
