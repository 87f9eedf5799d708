"""Near-duplicate vectors by an exact range join on their distance.

Vectors of length 1 whose cosine is at least ``t`` lie within a distance of
``r = sqrt(2 - 2t)``.  Every vector belongs to the cell of its nearest pivot.  Only
vectors within ``r`` of the plane between two pivots can have a partner across it;
these visit the other cell as guests.  Cells are then joined independently, in
blocks of bounded size.  Vectors with different numbers of components never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import written
from tarmac.llm.vectors import by_length, draw_pivots, matrix, pivots_of, usable_vectors

BLOCK_ROWS = 4096
SLACK = 1e-6  # absorbs rounding in the boundary test and in single-precision products

_FOUND = "id bigint, links bigint, root bigint"


def link_vectors(table: DataFrame, *, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per row: its id, n_links, component_id and kept.

    ``n_links`` counts the other rows whose cosine in double precision is at
    least ``threshold``; ``component_id`` is the smallest id reachable through
    links, and ``kept`` marks the row that has it.  Null and zero vectors and
    those with null or non-finite components link with nothing, and vectors link
    only with others of as many components.  Equal vectors are joined once,
    whatever their number.
    """
    usable = usable_vectors(table, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    members = written(usable.withColumn("key", F.xxhash64("vector")), "vectors")
    classes = written(members.groupBy("key", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    found = written(_join_cells(classes, threshold), "vector-links")
    links = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root")).withColumnRenamed("id", "joined")
    resolved = (
        classes.join(links, F.col("id") == F.col("linked"), "left")
        .join(components, F.col("id") == F.col("joined"), "left")
        .select(
            F.col("key").alias("class_key"),
            F.col("vector").alias("class_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    per_row = members.join(written(resolved, "vector-components"), (F.col("key") == F.col("class_key")) & (F.col("vector") == F.col("class_vector")))
    per_row = per_row.groupBy(F.col("id").alias("linked_id")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    own = F.col(id_column)
    return table.select(own).join(written(per_row, "vector-rows"), own == F.col("linked_id"), "left").select(
        own,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", own).cast("long").alias("component_id"),
        (F.coalesce("component_id", own).eqNullSafe(own)).alias("kept"),
    )


def _join_cells(classes: DataFrame, threshold: float) -> DataFrame:
    """Links and local components found in every block of every cell."""
    pivots = draw_pivots(classes, classes.count(), BLOCK_ROWS)
    pivots = {length: drawn / np.linalg.norm(drawn, axis=1, keepdims=True) for length, drawn in pivots.items()}
    reach = np.sqrt(max(2 - 2 * threshold, 0)) + SLACK

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each cell that a vector belongs to (side 0) or visits (side 1)."""
        for length, batch in by_length(batches):
            vectors = matrix(batch.column("vector"))
            cells, rows, home = cells_to_visit(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), pivots_of(pivots, length), reach)
            visitors = batch.take(pa.array(rows))
            place = [pa.array(np.full(len(rows), length), pa.int32()), pa.array(cells, pa.int32()), pa.array((cells != home[rows]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*place, *visitors.columns], names=["length", "cell", "side", *visitors.schema.names])

    visits = written(classes.select("id", "copies", "vector").mapInArrow(visit, "length int, cell int, side int, id bigint, copies bigint, vector array<double>"), "cell-visits")
    blocks = [F.ceil(F.count_if(F.col("side") == side) / BLOCK_ROWS).cast("int").alias(name) for side, name in enumerate(["residents", "guests"])]
    cells = written(visits.groupBy("length", "cell").agg(*blocks).where("residents > 0"), "cells")  # one row a pivot
    placed = visits.join(F.broadcast(cells), ["length", "cell"])
    part = F.pmod(F.xxhash64("id"), F.when(F.col("side") == 0, F.col("residents")).otherwise(F.col("guests"))).cast("int")
    # Residents meet the residents of each block (numbered from 0) and each block of guests (after those).
    others = F.explode(F.sequence(F.lit(0), F.col("residents") + F.col("guests") - 1))
    as_row = placed.where("side = 0").select("length", "cell", part.alias("block"), others.alias("others"), F.lit(0).alias("side"), "id", "copies", "vector")
    column = F.when(F.col("side") == 0, part).otherwise(F.col("residents") + part)
    as_column = placed.select("length", "cell", F.explode(F.sequence(F.lit(0), F.col("residents") - 1)).alias("block"), column.alias("others"), (F.col("side") + 1).alias("side"), "id", "copies", "vector")

    def link(group: pa.Table) -> pa.Table:
        return join_block(group, threshold)

    return as_row.union(as_column).groupBy("length", "cell", "block", "others").applyInArrow(link, _FOUND)


def cells_to_visit(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells and rows of all visits, and every row's own cell.

    A vector ``x`` of cell ``h`` is at least ``(d(x,i)**2 - d(x,h)**2) / (2 d(h,i))``
    away from every vector of cell ``i``.  Of two cells, only the vectors of the
    later one visit the earlier, so each pair meets once.
    """
    products = units @ pivots.T
    home = products.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    gap = (products[np.arange(len(units)), home][:, None] - products) / between[home]
    near = (gap <= reach) & (np.arange(len(pivots)) < home[:, None])
    near[np.arange(len(units)), home] = True
    rows, cells = np.nonzero(near)
    return cells, rows, home


def join_block(group: pa.Table, threshold: float) -> pa.Table:
    """Link counts and local components of one block of residents with one block of others.

    Side 0 holds the residents, 1 the residents as others, 2 guests.  A pair of
    residents meets in two blocks or twice in one and counts for its first
    member; a pair with a guest meets once and counts for both.
    """
    side = group.column("side").to_numpy()
    ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
    vectors = matrix(group.column("vector").combine_chunks())
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side > 0)
    links, roots = np.zeros(len(ids), np.int64), ids.copy()
    if len(left) and len(right):
        rough = vectors[left].astype(np.float32) @ vectors[right].astype(np.float32).T
        a, b = np.nonzero(rough >= threshold - 10 * SLACK)
        a, b = left[a], right[b]
        apart = ids[a] != ids[b]
        a, b = a[apart], b[apart]
        exact = np.concatenate([np.einsum("ij,ij->i", vectors[a[i : i + 65536]], vectors[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
        a, b = a[exact >= threshold], b[exact >= threshold]
        np.add.at(links, a, copies[b])
        guests = side[b] == 2
        np.add.at(links, b[guests], copies[a[guests]])
        while True:
            low = np.minimum(roots[a], roots[b])
            changed = (roots[a] != low) | (roots[b] != low)
            if not changed.any():
                break
            np.minimum.at(roots, a, low)
            np.minimum.at(roots, b, low)
    found = np.flatnonzero((links > 0) | (roots != ids))
    return pa.table({"id": ids[found], "links": links[found], "root": roots[found]})


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
