"""Flight edges and route-level queries.

An edge is one cleaned flight from origin to destination carrying its
departure delay (floored at zero).  Route queries aggregate edges per directed
(src, dst) pair; the number of routes is bounded by the square of the number of
airports, so everything after the first aggregate is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import link_weight
from tarmac.schema import EDGE_COLUMNS

DELAYED_EDGES_VIEW = "delayed_edges"


def flight_edges(trips: DataFrame) -> DataFrame:
    """One edge per trip row: ``delay, src, dst, city_dst, state_dst``; parallel edges kept."""
    return trips.select(*EDGE_COLUMNS)


def slim_edges(edges: DataFrame) -> DataFrame:
    """The ``(delay, src, dst)`` form of the edges used for motif search."""
    return edges.select("delay", "src", "dst")


def delayed_edges(edges: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Edges with ``delay > threshold``; null and zero delays are excluded."""
    return edges.where(F.col("delay") > threshold)


def delayed_from_origin(edges: DataFrame, origin: str = "SFO", threshold: float = 0.0) -> DataFrame:
    """Delayed edges leaving one airport (exact code match), all edge columns, repeats kept."""
    return edges.where((F.col("src") == origin) & (F.col("delay") > threshold))


def delayed_route_counts(
    spark: SparkSession,
    delayed: DataFrame,
    origins: Sequence[str] = ("PHL",),
    view: str = DELAYED_EDGES_VIEW,
) -> DataFrame:
    """Delayed flights per route from the listed origins, as ``(src, dest, count)`` rows.

    The delayed edges are published as a temporary view and queried with SQL
    text; origin codes are bound as named parameters, so the ``IN`` list is a
    plain predicate that Catalyst pushes down to the scan.  An empty list gives
    no rows.
    """
    delayed.createOrReplaceTempView(view)
    origins = list(origins)
    if not origins:
        return spark.sql(
            f"SELECT src, dst AS dest, count(1) AS count FROM {view} WHERE false GROUP BY src, dst"
        )
    markers = ", ".join(f":o{i}" for i in range(len(origins)))
    query = (
        f"SELECT src, dst AS dest, count(1) AS count FROM {view} "
        f"WHERE src IN ({markers}) AND delay > 0 GROUP BY src, dst"
    )
    return spark.sql(query, args={f"o{i}": o for i, o in enumerate(origins)})


def all_delayed_route_counts(delayed: DataFrame) -> DataFrame:
    """Delayed flights per route over every origin."""
    return delayed.groupBy("src", F.col("dst").alias("dest")).agg(F.count(F.lit(1)).alias("count"))


def link_weights(route_counts: DataFrame, step: int = 20) -> DataFrame:
    """Map link weight of each route: ``count div step + 1``."""
    return route_counts.select("src", "dest", "count", link_weight("count", step).alias("value"))


def route_delay_percentiles(edges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of the delay per route.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per route and
    merges sketches across tasks, so a hub route never gathers its values in
    one place.  With ``accuracy=1000`` the rank error is at most ``n / 1000``,
    and routes with fewer than 1000 values get the exact answer (the value at
    rank ``ceil(q * n)``).
    """
    return edges.groupBy("src", "dst").agg(
        F.count("delay").alias("flights"),
        F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "src",
        "dst",
        "flights",
        F.col("_p")[0].cast("double").alias("p50_delay"),
        F.col("_p")[1].cast("double").alias("p90_delay"),
    )
