"""Exact search of the vectors with the largest inner product, through distances to pivots.

An added component gives all indexed vectors the same length ``m``, so that the
largest inner product is the smallest distance.  The index keys every vector by
its nearest pivot and its distance from it, in blocks of bounded size.  Queries
are dealt to blocks too, and each of these meets each block of the index.  A query
looks through a block in rings around the pivot, from its own distance outwards
both ways, until the triangle inequality rules out anything better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import written
from tarmac.llm.vectors import by_length, draw_pivots, matrix, pivots_of, usable_vectors

BLOCK_ROWS = 8192
RING_ROWS = 1024
QUERY_ROWS = 256

_FOUND = "query_id bigint, vec_id bigint, score double"


def search_largest_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, other than its own id.

    Both tables have (id, vector) with finite doubles, as from ``usable_vectors``.
    A query is compared with the vectors of as many components.  Returns query_id, rank from 1, vec_id and score; ties
    go to the smaller id, and a query gets fewer rows if there are fewer.
    Scores are exact for whole-number components while sums stay below 2**53.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = F.size("vector").alias("length")
    lengths = vectors.groupBy(length).agg(F.count("*").alias("number"), F.max(squares).alias("largest")).collect()  # one row a length
    largest = {r["length"]: r["largest"] for r in lengths}
    pivots = draw_pivots(vectors, sum(r["number"] for r in lengths), BLOCK_ROWS)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in by_length(batches):
            distances = pivot_distances(matrix(batch.column("vector")), pivots_of(pivots, length), largest[length])
            cells = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(cells), length), pa.int32()), pa.array(cells, pa.int32()), pa.array(distances[np.arange(len(cells)), cells])],
                names=["id", "vector", "length", "cell", "distance"],
            )

    index = written(vectors.select("id", "vector").mapInArrow(assign, "id bigint, vector array<double>, length int, cell int, distance double"), "pivot-index")
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    parts = queries.groupBy(length).agg(blocks.alias("parts"))
    cells = F.broadcast(written(index.groupBy("length", "cell").agg(blocks.alias("blocks")).join(parts, "length"), "index-cells"))  # one row a pivot

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def own_number(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    indexed = index.join(cells, ["length", "cell"]).select("length", "cell", own_number("blocks").alias("block"), numbers("parts").alias("part"), F.lit(False).alias("asks"), "id", "vector", "distance")
    asked = queries.select("id", "vector", length).join(cells, "length").select("length", "cell", numbers("blocks").alias("block"), own_number("parts").alias("part"), F.lit(True).alias("asks"), "id", "vector", F.lit(0.0).alias("distance"))

    def search(group: pa.Table) -> pa.Table:
        length = group.column("length")[0].as_py()
        return search_block(group, pivots_of(pivots, length), largest[length], k)

    found = indexed.union(asked).groupBy("length", "cell", "block", "part").applyInArrow(search, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, largest: float) -> np.ndarray:
    """Distances to the pivots, after all have got the component that makes their squared length ``largest``."""
    added = np.sqrt(np.maximum(largest - np.einsum("ij,ij->i", vectors, vectors), 0))
    pivot_added = np.sqrt(np.maximum(largest - np.einsum("ij,ij->i", pivots, pivots), 0))
    return np.sqrt(np.maximum(2 * largest - 2 * (vectors @ pivots.T + np.outer(added, pivot_added)), 0))


def search_block(group: pa.Table, pivots: np.ndarray, largest: float, k: int) -> pa.Table:
    """The ``k`` best of one block for each query of the group."""
    asks = group.column("asks").to_numpy()
    ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector").combine_chunks())
    distance = group.column("distance").to_numpy()
    rows, questions = np.flatnonzero(~asks), np.flatnonzero(asks)
    results: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(rows) and len(questions):
        rows = rows[np.lexsort((ids[rows], distance[rows]))]
        pivot = pivots[group.column("cell")[0].as_py()]
        squares = np.einsum("ij,ij->i", vectors[questions], vectors[questions])
        away = np.sqrt(np.maximum(squares + largest - 2 * vectors[questions] @ pivot, 0))
        order = np.argsort(away)
        # Products of whole numbers below 2**24 are exact in single precision.
        whole = max(largest, squares.max()) < 1 << 24 and not (vectors % 1).any()
        exact = vectors.astype(np.float32) if whole else vectors
        for start in range(0, len(order), QUERY_ROWS):
            own = order[start : start + QUERY_ROWS]
            results.append(search_rings(exact[questions[own]], ids[questions[own]], squares[own], away[own], exact[rows], ids[rows], distance[rows], largest, k))
    query, found, score = (np.concatenate(x) for x in zip(*results)) if results else (np.zeros(0, np.int64),) * 3
    return pa.table({"query_id": query, "vec_id": found, "score": score.astype(np.float64)})


def search_rings(asked, asked_ids, squares, away, rows, ids, distance, largest, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search rows sorted by distance from the pivot, ring by ring, for queries at similar distances."""
    rings = [(i, min(i + RING_ROWS, len(rows))) for i in range(0, len(rows), RING_ROWS)]
    gaps = [np.maximum(np.maximum(distance[a] - away, away - distance[b - 1]), 0) for a, b in rings]
    scores = np.full((len(asked), 0), 0.0)
    names = np.zeros((len(asked), 0), dtype=np.int64)
    for ring in np.argsort([g.min() for g in gaps], kind="stable"):
        if scores.shape[1] >= k:
            best_possible = (squares + largest - gaps[ring] ** 2) / 2
            if (best_possible * (1 + 1e-9) + 1e-6 < scores[:, k - 1]).all():
                continue
        a, b = rings[ring]
        products = (asked @ rows[a:b].T).astype(np.float64)
        products[asked_ids[:, None] == ids[a:b]] = -np.inf
        scores = np.concatenate([scores, products], axis=1)
        names = np.concatenate([names, np.broadcast_to(ids[a:b], products.shape)], axis=1)
        scores, names = largest_first(scores, names, k)
    query = np.repeat(asked_ids, scores.shape[1]).reshape(scores.shape)
    real = scores > -np.inf
    return query[real], names[real], scores[real]


def largest_first(scores: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores of each row in order, ties by name."""
    if scores.shape[1] > k:
        # Everything at least as large as the k-th score can be among the best; the rest is set aside.
        bar = np.partition(scores, -k, axis=1)[:, -k][:, None]
        width = int((scores >= bar).sum(axis=1).max())
        if width < scores.shape[1]:
            keep = np.argsort(scores < bar, axis=1, kind="stable")[:, :width]
            scores, names = np.take_along_axis(scores, keep, 1), np.take_along_axis(names, keep, 1)
    order = np.lexsort((names, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)


def whole_steps(vector: str, scale: int) -> Column:
    """Components rounded down to whole steps of ``1 / scale``."""
    return F.transform(vector, lambda x: F.floor(x * scale).cast("double"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product in steps of 1/64."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = usable_vectors(table, "vec_id", "embedding").select("id", whole_steps("vector", 64).alias("vector"))
    found = search_largest_products(vectors.where(F.col("id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
