"""The airport graph: vertices, edges, attribute conflicts, size, PageRank and motifs.

Vertices are origin airports; edges are flights, so parallel edges act as
weights.  Every graph step first collapses flights into routes with a partial
aggregate; routes are bounded by the square of the number of airports, so the
iterative and join-heavy steps run on small data however many flights there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir


def airport_vertices(trips: DataFrame, country: str = "USA") -> DataFrame:
    """One vertex per origin airport: ``id, City, State, Country``.

    An airport recorded under several (city, state) pairs keeps the smallest
    pair, so every id occurs once.  Destination-only airports get no vertex.
    The distinct (airport, city, state) triples are found first with a hash
    aggregate (map-side partial); the smallest pair per airport is then picked
    by a window over those few spellings, so no sort runs over the flights.
    """
    spellings = trips.select("src", "city_src", "state_src").distinct()
    first = Window.partitionBy("src").orderBy(F.col("city_src").asc(), F.col("state_src").asc())
    smallest = spellings.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return smallest.select(
        F.col("src").alias("id"),
        F.col("city_src").alias("City"),
        F.col("state_src").alias("State"),
        F.lit(country).alias("Country"),
    )


def airport_attribute_conflicts(trips: DataFrame) -> DataFrame:
    """Origins recorded under more than one (city, state) pair, with the pairs as labels.

    ``collect_set`` deduplicates pairs map-side; its size per airport is the
    number of spellings of one airport, not the number of flights.
    """
    pairs = trips.groupBy("src").agg(F.collect_set(F.struct("city_src", "state_src")).alias("_p"))
    labels = F.array_sort(F.transform("_p", lambda p: F.concat(p["city_src"], F.lit(", "), p["state_src"])))
    return (
        pairs.where(F.size("_p") > 1)
        .select(F.col("src").alias("id"), F.size("_p").cast("bigint").alias("variants"), labels.alias("labels"))
    )


def route_weights(edges: DataFrame) -> DataFrame:
    """Number of edges per directed route: ``src, dst, flights``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("flights"))


def edges_without_vertex(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Per airport code with no vertex, the number of edges touching it.

    Edges are collapsed to routes first; each route contributes its flights to
    each of its endpoints (a self-loop counts once).  Without ``vertices`` the
    vertices are the origins of the edges: one aggregate per endpoint marks
    whether it ever is an origin, so the flights are read once and no join is
    needed.  With ``vertices`` the endpoints are matched with an anti join.
    """
    routes = route_weights(edges)
    ends = routes.select(
        F.explode(
            F.when(F.col("src") == F.col("dst"), F.array(F.struct(F.col("src").alias("airport"), F.lit(True).alias("origin"))))
            .otherwise(F.array(F.struct(F.col("src").alias("airport"), F.lit(True).alias("origin")),
                               F.struct(F.col("dst").alias("airport"), F.lit(False).alias("origin"))))
        ).alias("end"),
        "flights",
    ).select("end.airport", "end.origin", "flights")
    if vertices is None:
        per_airport = ends.groupBy("airport").agg(
            F.max("origin").alias("is_origin"), F.sum("flights").cast("bigint").alias("edges")
        )
        return per_airport.where(~F.col("is_origin")).select("airport", "edges")
    missing = ends.join(vertices.select(F.col("id").alias("airport")), "airport", "left_anti")
    return missing.groupBy("airport").agg(F.sum("flights").cast("bigint").alias("edges"))


def origin_ids(routes: DataFrame) -> DataFrame:
    """Vertex ids of the origin airports of a route table."""
    return routes.select(F.col("src").alias("id")).distinct()


def endpoint_ids(routes: DataFrame) -> DataFrame:
    """Vertex ids of every airport at either end of a route table."""
    return routes.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def graph_size(edges: DataFrame) -> DataFrame:
    """Vertex and edge counts in one aggregate.

    Vertices are the distinct origins of the edges, exactly the rows of
    ``airport_vertices``; edges count parallel edges and edges to airports
    without a vertex.
    """
    return edges.agg(
        F.count_distinct("src").cast("bigint").alias("vertices"),
        F.count(F.lit(1)).cast("bigint").alias("edges"),
    )


def pagerank(
    vertices: DataFrame | None,
    edges: DataFrame,
    max_iter: int = 5,
    reset_probability: float = 0.15,
    checkpoint: bool = True,
    all_endpoints: bool = False,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Static PageRank over a multigraph whose parallel edges act as weights.

    ``r(v)`` starts at 1; each iteration sets
    ``r(v) = reset + (1 - reset) * sum_u r(u) * w(u, v) / W(u)`` for all ``v`` at
    once, where ``w`` counts edges between vertices and ``W(u)`` is the out-weight
    of ``u``; vertices with no out-edge pass nothing on.  Finally ranks are scaled
    to sum to the number of vertices.  Edges with an endpoint that is not a
    vertex are ignored.  With ``vertices=None`` the vertices are the origins of
    the edges (every endpoint with ``all_endpoints``).

    Flights are collapsed to route weights once (one shuffle with map-side
    combine) and checkpointed to the shared checkpoint folder; the route table
    holds at most one row per airport pair, so each iteration is a join of two
    small tables plus one aggregate per destination, and the flights are read once.
    Ranks are checkpointed every ``checkpoint_interval`` iterations, which keeps
    the lineage of long runs short.
    """
    routes = route_weights(edges)
    if checkpoint:
        ensure_checkpoint_dir(edges.sparkSession)
        routes = routes.checkpoint()
    if vertices is None:
        ids = endpoint_ids(routes) if all_endpoints else origin_ids(routes)
    else:
        ids = vertices.select("id").distinct()
    routes = routes.join(ids.select(F.col("id").alias("src")), "src", "left_semi").join(
        ids.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    out_weight = Window.partitionBy("src")
    norm = routes.select("src", "dst", (F.col("flights") / F.sum("flights").over(out_weight)).alias("p"))
    ranks = ids.select("id", F.lit(1.0).alias("r"))
    for step in range(1, max_iter + 1):
        inflow = (
            norm.join(ranks.select(F.col("id").alias("src"), "r"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("p")).alias("inflow"))
        )
        ranks = ids.join(inflow.select(F.col("dst").alias("id"), "inflow"), "id", "left").select(
            "id", (F.lit(reset_probability) + F.lit(1.0 - reset_probability) * F.coalesce("inflow", F.lit(0.0))).alias("r")
        )
        if checkpoint and (step % checkpoint_interval == 0 or step == max_iter):
            ranks = ranks.checkpoint()
    # Rescale so ranks sum to the vertex count: one aggregate row gives the
    # factor, applied to every rank as a literal.
    total, count = ranks.agg(F.sum("r"), F.count(F.lit(1))).first()
    factor = count / total if total else 1.0
    return ranks.select("id", (F.col("r") * F.lit(factor)).alias("pagerank"))


def top_ranked_airports(ranks: DataFrame, vertices: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` airports with the highest PageRank (rounded to 9 places), ties by id."""
    joined = ranks.join(vertices, "id")
    order = [F.round("pagerank", 9).desc(), F.col("id").asc()]
    top = joined.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id",
        "City",
        "State",
        "Country",
        "pagerank",
    )


def two_hop_routes(edges: DataFrame) -> DataFrame:
    """Two-hop connections ``a -> b -> c`` with ``a != c`` and the flights on each leg.

    Flights are collapsed to routes and checkpointed before the self-join, so
    the flights are read once and the join runs on at most one row per airport
    pair; its output is inherently one row per
    (in-route, out-route) pair through ``b``, bounded by the square of the number
    of airports per ``b``.
    """
    routes = route_weights(edges)
    ensure_checkpoint_dir(edges.sparkSession)
    routes = routes.checkpoint()
    first = routes.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("flights").alias("flights_ab"))
    second = routes.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("flights").alias("flights_bc"))
    return (
        first.join(second, "b")
        .where(F.col("a") != F.col("c"))
        .select("a", "b", "c", F.col("flights_ab").cast("bigint"), F.col("flights_bc").cast("bigint"))
    )


def fewest_flights(edges: DataFrame) -> DataFrame:
    """For each ordered pair of airports, the fewest flights that lead from one to the other.

    Flights collapse to routes first, so the tables are bounded by the square of
    the number of airports.  Each pass extends only the pairs found in the last
    one, and ends when none is new.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    routes = edges.where("src != dst").select("src", "dst").distinct().checkpoint()
    onward = routes.toDF("via", "to")
    found = latest = routes.withColumn("flights", F.lit(1))
    flights = 1
    while not latest.isEmpty():
        flights += 1
        reached = latest.join(onward, F.col("dst") == F.col("via")).where("src != to").select("src", F.col("to").alias("dst")).distinct()
        latest = reached.join(found, ["src", "dst"], "left_anti").withColumn("flights", F.lit(flights)).checkpoint()
        found = found.union(latest)
    return found


def closure_impact(edges: DataFrame) -> DataFrame:
    """Per airport: the connections that break, or need more flights, if it closes.

    ``pairs_cut`` counts the ordered pairs of other airports that only lead
    through it, ``pairs_longer`` those that remain connected by more flights.
    Every task gets the whole route map as a matrix, whose size follows the
    airport list and not the flights, and closes some of the airports in turn.
    """
    routes = edges.select("src", "dst").distinct().collect()  # at most one row a pair of airports
    names = sorted({name for route in routes for name in route if name is not None})
    place = {name: i for i, name in enumerate(names)}
    direct = np.zeros((len(names), len(names)), dtype=bool)
    for src, dst in routes:
        if src is not None and dst is not None and src != dst:
            direct[place[src], place[dst]] = True
    usual = fewest_steps(direct)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut, longer = [], []
            for closed in batch.column("place").to_pylist():
                left = np.delete(np.arange(len(direct)), closed)
                before, after = usual[np.ix_(left, left)], fewest_steps(direct[np.ix_(left, left)])
                cut.append(int(((before > 0) & (after == 0)).sum()))
                longer.append(int((after > before).sum()))
            yield pa.RecordBatch.from_pydict({"airport": batch.column("airport"), "pairs_cut": pa.array(cut, pa.int64()), "pairs_longer": pa.array(longer, pa.int64())})

    spark = edges.sparkSession
    numbered = spark.createDataFrame(list(place.items()), "airport string, place int").repartition(len(names) // 16 + 1)
    return numbered.mapInArrow(close, "airport string, pairs_cut bigint, pairs_longer bigint")


def fewest_steps(direct: np.ndarray) -> np.ndarray:
    """Fewest steps between each two different points of a graph; 0 where no way leads."""
    steps = direct.astype(np.int32)
    onward = direct.astype(np.float32)
    latest, number = onward, 1
    while latest.any():
        number += 1
        new = (latest @ onward > 0) & (steps == 0)
        np.fill_diagonal(new, False)
        steps[new] = number
        latest = new.astype(np.float32)
    return steps
