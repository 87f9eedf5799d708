"""Route queries over flight edges, and the ranking job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import rankings, routes
from tarmac.plans.common import CLEANED_SQL, EDGES_SQL, cleaned, edges, store_edges
from tarmac.operators.cleaning import trip_table
from tarmac.session import run_dir
from tarmac.sources.tables import read_table

_EDGE_COLS = "delay, src, dst, city_dst, state_dst"


def flight_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of all cleaned flights, stored by origin; the other route and graph queries read them from there."""
    return store_edges(spark, tables_dir)


FLIGHT_EDGES_SQL = EDGES_SQL


def delayed_from_origin(spark: SparkSession, tables_dir: str, origin: str = "SFO") -> DataFrame:
    return routes.delayed_from_origin(edges(spark, tables_dir), origin)


DELAYED_FROM_ORIGIN_SQL = f"SELECT {_EDGE_COLS} FROM ({EDGES_SQL}) WHERE src = 'SFO' AND delay > 0"


def delayed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.delayed_edges(edges(spark, tables_dir))


DELAYED_EDGES_SQL = f"SELECT {_EDGE_COLS} FROM ({EDGES_SQL}) WHERE delay > 0"


def route_mean_delay_from_origin(spark: SparkSession, tables_dir: str, origin: str = "ATL") -> DataFrame:
    return rankings.route_mean_delay(edges(spark, tables_dir), origin)


ROUTE_MEAN_DELAY_FROM_ORIGIN_SQL = f"""
SELECT src, dst, avg(delay) AS mean_delay,
       (row_number() OVER (ORDER BY round(avg(delay), 9) DESC, dst))::INTEGER AS rank
FROM ({EDGES_SQL}) WHERE src = 'ATL' AND delay > 0 GROUP BY src, dst
"""


def route_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.route_trip_counts(edges(spark, tables_dir))


ROUTE_TRIP_COUNTS_SQL = f"SELECT src, dst, count(delay)::BIGINT AS trips FROM ({EDGES_SQL}) GROUP BY src, dst"


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return rankings.top_routes(rankings.route_trip_counts(edges(spark, tables_dir)), k)


TOP_ROUTES_SQL = f"""
SELECT (row_number() OVER (ORDER BY trips DESC, src, dst))::INTEGER AS rank, src, dst, trips
FROM ({ROUTE_TRIP_COUNTS_SQL}) ORDER BY rank LIMIT 20
"""


def delayed_route_counts(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    return routes.delayed_route_counts(spark, routes.delayed_edges(edges(spark, tables_dir)), origins)


DELAYED_ROUTE_COUNTS_SQL = f"""
SELECT src, dst AS dest, count(*)::BIGINT AS count
FROM ({EDGES_SQL}) WHERE src IN ('PHL') AND delay > 0 GROUP BY src, dst
"""


def link_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = routes.all_delayed_route_counts(routes.delayed_edges(edges(spark, tables_dir)))
    return routes.link_weights(counts)


LINK_WEIGHTS_SQL = f"""
SELECT src, dst AS dest, count(*)::BIGINT AS count, (count(*) // 20 + 1)::BIGINT AS value
FROM ({EDGES_SQL}) WHERE delay > 0 GROUP BY src, dst
"""


def approx_route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_delay_percentiles(edges(spark, tables_dir))


# The exact answer; the approximate query equals it on routes with fewer than 1000 flights.
APPROX_ROUTE_DELAY_PERCENTILES_SQL = f"""
WITH e AS ({EDGES_SQL}),
n AS (SELECT src, dst, count(delay) AS flights FROM e GROUP BY src, dst),
o AS (SELECT src, dst, delay, row_number() OVER (PARTITION BY src, dst ORDER BY delay) AS pos
      FROM e WHERE delay IS NOT NULL)
SELECT n.src, n.dst, n.flights::BIGINT AS flights,
       (SELECT o.delay FROM o WHERE o.src = n.src AND o.dst = n.dst AND o.pos = ceil(0.5 * n.flights)) AS p50_delay,
       (SELECT o.delay FROM o WHERE o.src = n.src AND o.dst = n.dst AND o.pos = ceil(0.9 * n.flights)) AS p90_delay
FROM n
"""


def delay_ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job: top carriers by delay with their names, plus the route rankings.

    Flights are cleaned once and the edge table is written and reused by the
    four side outputs (ATL route means, top 20 routes, delayed SFO flights and
    PHL delayed route counts), each written as a table in the run's folder.
    """
    out = run_dir(spark, "delay_ranking_report", tables_dir)
    clean = cleaned(spark, tables_dir)
    trips = trip_table(clean)
    routes.flight_edges(trips).write.parquet(f"{out}/edges")
    edge_table = spark.read.parquet(f"{out}/edges")
    side = {
        "route_mean_delay_ATL": rankings.route_mean_delay(edge_table, "ATL"),
        "top_routes": rankings.top_routes(rankings.route_trip_counts(edge_table), 20),
        "delayed_from_SFO": routes.delayed_from_origin(edge_table, "SFO"),
        "delayed_route_counts_PHL": routes.delayed_route_counts(spark, routes.delayed_edges(edge_table), ["PHL"]),
    }
    for name, df in side.items():
        df.write.parquet(f"{out}/{name}")
    ranked = rankings.top_delay_carriers(rankings.carrier_delay_totals(clean), 10)
    report = rankings.attach_carrier_names(ranked, read_table(spark, tables_dir, "carriers"))
    report.write.parquet(f"{out}/top_delay_carriers")
    return spark.read.parquet(f"{out}/top_delay_carriers").orderBy("rank")


DELAY_RANKING_REPORT_SQL = f"""
WITH t AS (
  SELECT (row_number() OVER (ORDER BY total_delay DESC NULLS LAST, OP_UNIQUE_CARRIER))::INTEGER AS rank,
         OP_UNIQUE_CARRIER, total_delay
  FROM (SELECT OP_UNIQUE_CARRIER, sum(DEP_DELAY_NEW) AS total_delay FROM ({CLEANED_SQL}) GROUP BY 1)
  ORDER BY rank LIMIT 10)
SELECT t.rank, t.OP_UNIQUE_CARRIER, t.total_delay, c.carrier_name
FROM t LEFT JOIN carriers c ON c.carrier_code = t.OP_UNIQUE_CARRIER
"""
