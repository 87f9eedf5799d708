"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches, as (id, component).

    ``links`` has two id columns.  Each pass hangs the larger neighbours of
    every id, then its smaller ones, under the smallest id next to it (large-star
    and small-star), until every id hangs directly under its component.  The
    number of passes grows with the logarithm of the longest path.  Passes are
    written tables, so nodes with very many links are split among tasks.
    """
    one, other = (F.col(f"`{c}`") for c in links.columns)
    edges = written(links.where(one != other).select(F.greatest(one, other).alias("id"), F.least(one, other).alias("component")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("component").alias("id"), F.col("id").alias("component")))
        large = written(_hang(both, "component > id", False), "large-star")
        edges = written(_hang(large, "true", True), "small-star")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _hang(edges: DataFrame, which: str, with_self: bool) -> DataFrame:
    """Hang the chosen neighbours of each id under the smallest of its neighbours and itself."""
    lowest = edges.groupBy(F.col("id").alias("node")).agg(F.min("component").alias("lowest"))
    lowest = written(lowest.select("node", F.least("node", "lowest").alias("lowest")), "lowest")
    moved = edges.where(which).join(lowest, F.col("id") == F.col("node")).select(F.col("component").alias("id"), F.col("lowest").alias("component"))
    if with_self:
        moved = moved.union(lowest)
    return moved.where("id != component").distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edges: their number and an order-free checksum."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first())
