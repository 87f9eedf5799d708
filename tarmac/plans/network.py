"""Airport graph queries, the delayed-route map and the network job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import graph, route_map, routes
from tarmac.operators.cleaning import trip_table
from tarmac.plans.common import EDGES_SQL, TRIPS_SQL, cleaned, edges, trips
from tarmac.plans.routes import DELAYED_ROUTE_COUNTS_SQL
from tarmac.session import ensure_checkpoint_dir, kept_output, run_dir
from tarmac.sources.tables import read_table


def airport_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.airport_vertices(trips(spark, tables_dir))


AIRPORT_VERTICES_SQL = f"""
SELECT DISTINCT ON (src) src AS id, city_src AS City, state_src AS State, 'USA' AS Country
FROM ({TRIPS_SQL}) ORDER BY src, city_src, state_src
"""


def airport_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.airport_attribute_conflicts(trips(spark, tables_dir))


AIRPORT_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT src AS id, count(*)::BIGINT AS variants, list_sort(list(city_src || ', ' || state_src)) AS labels
FROM (SELECT DISTINCT src, city_src, state_src FROM ({TRIPS_SQL})) GROUP BY src HAVING count(*) > 1
"""


def edges_without_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges per destination code that is not a vertex (vertices are the origins of the same edges)."""
    return graph.edges_without_vertex(edges(spark, tables_dir))


EDGES_WITHOUT_VERTEX_SQL = f"""
WITH e AS ({EDGES_SQL}),
ends AS (SELECT src AS airport FROM e UNION ALL SELECT dst FROM e WHERE dst <> src)
SELECT airport, count(*)::BIGINT AS edges FROM ends
WHERE airport NOT IN (SELECT DISTINCT src FROM e) GROUP BY airport
"""


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_size(edges(spark, tables_dir))


GRAPH_SIZE_SQL = f"SELECT count(DISTINCT src)::BIGINT AS vertices, count(*)::BIGINT AS edges FROM ({EDGES_SQL})"


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank with the origin airports as vertices (the ids of ``airport_vertices``)."""
    return graph.pagerank(None, edges(spark, tables_dir))


def airport_pagerank_all_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank with every airport at either end of a flight as a vertex."""
    return graph.pagerank(None, edges(spark, tables_dir), all_endpoints=True)


def _pagerank_sql(vertices_sql: str, iterations: int = 5, reset: float = 0.15) -> str:
    steps = [
        f"e AS ({EDGES_SQL})",
        f"v AS ({vertices_sql})",
        "w AS (SELECT src, dst, count(*) AS flights FROM e "
        "WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v) GROUP BY src, dst)",
        "p AS (SELECT src, dst, flights / sum(flights) OVER (PARTITION BY src) AS p FROM w)",
        "r0 AS (SELECT id, 1.0::DOUBLE AS r FROM v)",
    ]
    for i in range(1, iterations + 1):
        steps.append(
            f"r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(i.inflow, 0) AS r FROM v LEFT JOIN "
            f"(SELECT p.dst, sum(r{i - 1}.r * p.p) AS inflow FROM p JOIN r{i - 1} ON p.src = r{i - 1}.id "
            f"GROUP BY p.dst) AS i ON v.id = i.dst)"
        )
    return (
        "WITH " + ",\n".join(steps)
        + f"\nSELECT id, r * count(*) OVER () / sum(r) OVER () AS pagerank FROM r{iterations}"
    )


AIRPORT_PAGERANK_SQL = _pagerank_sql("SELECT DISTINCT src AS id FROM e")
AIRPORT_PAGERANK_ALL_ENDPOINTS_SQL = _pagerank_sql("SELECT src AS id FROM e UNION SELECT dst FROM e")


def top_ranked_airports(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    vertices = graph.airport_vertices(trips(spark, tables_dir))
    return graph.top_ranked_airports(graph.pagerank(None, edges(spark, tables_dir)), vertices, k)


TOP_RANKED_AIRPORTS_SQL = f"""
WITH pr AS ({AIRPORT_PAGERANK_SQL}), v AS ({AIRPORT_VERTICES_SQL})
SELECT (row_number() OVER (ORDER BY round(pr.pagerank, 9) DESC, v.id))::INTEGER AS rank,
       v.id, v.City, v.State, v.Country, pr.pagerank
FROM pr JOIN v ON pr.id = v.id ORDER BY rank LIMIT 20
"""


def route_motif_two_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.two_hop_routes(routes.slim_edges(edges(spark, tables_dir)))


ROUTE_MOTIF_TWO_HOP_SQL = f"""
WITH r AS (SELECT src, dst, count(*) AS n FROM ({EDGES_SQL}) GROUP BY src, dst)
SELECT r1.src AS a, r1.dst AS b, r2.dst AS c, r1.n::BIGINT AS flights_ab, r2.n::BIGINT AS flights_bc
FROM r AS r1 JOIN r AS r2 ON r1.dst = r2.src WHERE r1.src <> r2.dst
"""


def _route_counts(spark: SparkSession, tables_dir: str, origins: Sequence[str]) -> DataFrame:
    """Delayed route counts from the origins, checkpointed: the map queries read them several times.

    The table holds at most one row per airport pair, so the checkpoint is
    small while the flight scan behind it runs once.
    """
    counts = routes.delayed_route_counts(spark, routes.delayed_edges(edges(spark, tables_dir)), origins)
    ensure_checkpoint_dir(spark)
    return counts.checkpoint()


def route_endpoints(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    return route_map.route_endpoints(_route_counts(spark, tables_dir, origins))


ROUTE_ENDPOINTS_SQL = f"""
WITH rc AS ({DELAYED_ROUTE_COUNTS_SQL})
SELECT DISTINCT replace(x, '_', ' ') AS name FROM (SELECT src AS x FROM rc UNION ALL SELECT dest FROM rc)
"""


def write_documents(docs: DataFrame, folder: str) -> None:
    """Write one JSON document per origin, each in its own folder."""
    docs.select("origin", "document").write.partitionBy("origin").text(folder)


def node_link_export(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    """Nodes and links of each origin's delayed routes; one JSON document per origin is written as text."""
    docs = kept_output(route_map.node_link_export(_route_counts(spark, tables_dir, origins)), "node_link_export", tables_dir, "graphs")
    write_documents(docs, f"{run_dir(spark, 'node_link_export', tables_dir)}/node_link_json")
    return docs


NODE_LINK_EXPORT_SQL = f"""
WITH rc AS ({DELAYED_ROUTE_COUNTS_SQL}),
l AS (SELECT src AS origin, replace(src, '_', ' ') AS s, replace(dest, '_', ' ') AS t,
             (count // 20 + 1)::BIGINT AS value FROM rc),
n AS (SELECT origin, name, (row_number() OVER (PARTITION BY origin ORDER BY name) - 1)::INTEGER AS pos
      FROM (SELECT DISTINCT origin, s AS name FROM l UNION SELECT origin, t FROM l)),
nodes AS (SELECT origin, list({{'name': name}} ORDER BY pos) AS nodes FROM n GROUP BY origin),
links AS (SELECT l.origin, list({{'source': ns.pos, 'target': nt.pos, 'value': l.value}}
                                ORDER BY ns.pos, nt.pos, l.value) AS links
          FROM l JOIN n AS ns ON ns.origin = l.origin AND ns.name = l.s
                 JOIN n AS nt ON nt.origin = l.origin AND nt.name = l.t GROUP BY l.origin)
SELECT nodes.origin, nodes, links, to_json({{'nodes': nodes, 'links': links}})::VARCHAR AS document
FROM nodes JOIN links USING (origin)
"""


def airport_degree(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    return route_map.airport_degree(_route_counts(spark, tables_dir, origins))


AIRPORT_DEGREE_SQL = f"""
WITH rc AS ({DELAYED_ROUTE_COUNTS_SQL}),
ends AS (SELECT replace(src, '_', ' ') AS airport FROM rc UNION ALL SELECT replace(dest, '_', ' ') FROM rc)
SELECT airport, count(*)::BIGINT AS degree, sqrt(count(*)) AS node_size FROM ends GROUP BY airport
"""


def adjacency_lists(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    return route_map.adjacency_lists(_route_counts(spark, tables_dir, origins))


ADJACENCY_LISTS_SQL = f"""
WITH rc AS ({DELAYED_ROUTE_COUNTS_SQL})
SELECT replace(src, '_', ' ') AS origin, list_sort(list(DISTINCT replace(dest, '_', ' '))) AS destinations,
       count(*)::BIGINT AS routes
FROM rc GROUP BY 1
"""


def locate_airports(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    names = route_map.route_endpoints(_route_counts(spark, tables_dir, origins))
    return route_map.locate_airports(names, read_table(spark, tables_dir, "airports"))


_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

COORDINATES_SQL = f"""
SELECT iata, arg_min(lon, (lat, lon)) AS longitude, min(lat) AS latitude FROM (
  SELECT iata,
         CASE WHEN regexp_full_match(trim(latitude), '{_DECIMAL}') THEN trim(latitude)::DOUBLE END AS lat,
         CASE WHEN regexp_full_match(trim(longitude), '{_DECIMAL}') THEN trim(longitude)::DOUBLE END AS lon
  FROM airports) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY iata
"""

LOCATE_AIRPORTS_SQL = f"""
WITH names AS ({ROUTE_ENDPOINTS_SQL}), c AS ({COORDINATES_SQL})
SELECT names.name, c.longitude, c.latitude FROM names LEFT JOIN c ON c.iata = names.name
"""


def route_map_data(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    """Places, sizes and destinations of the airports on the route map, written for the drawing step."""
    rows = route_map.route_map_data(_route_counts(spark, tables_dir, origins), read_table(spark, tables_dir, "airports"))
    return kept_output(rows, "route_map_data", tables_dir, "route_map_data")


ROUTE_MAP_DATA_SQL = f"""
WITH loc AS ({LOCATE_AIRPORTS_SQL}), deg AS ({AIRPORT_DEGREE_SQL}), adj AS ({ADJACENCY_LISTS_SQL})
SELECT loc.name, loc.longitude, loc.latitude, deg.degree, deg.node_size,
       coalesce(adj.destinations, []::VARCHAR[]) AS destinations,
       (row_number() OVER (ORDER BY deg.degree DESC, loc.name))::INTEGER AS draw_order
FROM loc LEFT JOIN deg ON deg.airport = loc.name LEFT JOIN adj ON adj.origin = loc.name
"""


def airport_network_report(spark: SparkSession, tables_dir: str, origins: Sequence[str] = ("PHL",)) -> DataFrame:
    """The graph job: build the airport graph, rank airports and export the delayed-route map.

    Vertices and edges are written once in the run's folder and every later
    step reads them back, so the flight table is scanned and cleaned once.
    Side outputs: graph size, edges to airports without a vertex, one
    node-link JSON document per origin and the route map rows.
    """
    out = run_dir(spark, "airport_network_report", tables_dir)
    ensure_checkpoint_dir(spark)
    t = trip_table(cleaned(spark, tables_dir))
    graph.airport_vertices(t).write.parquet(f"{out}/vertices")
    routes.flight_edges(t).write.parquet(f"{out}/edges")
    vertices = spark.read.parquet(f"{out}/vertices")
    edge_table = spark.read.parquet(f"{out}/edges")
    graph.graph_size(edge_table).write.parquet(f"{out}/graph_size")
    graph.edges_without_vertex(edge_table, vertices).write.parquet(f"{out}/edges_without_vertex")
    counts = routes.delayed_route_counts(spark, routes.delayed_edges(edge_table), origins).checkpoint()
    docs = route_map.node_link_export(counts)
    write_documents(docs, f"{out}/node_link_json")
    airports = read_table(spark, tables_dir, "airports")
    route_map.route_map_data(counts, airports).write.parquet(f"{out}/route_map_data")
    ranked = graph.top_ranked_airports(graph.pagerank(None, edge_table), vertices, 20)
    ranked.write.parquet(f"{out}/top_ranked_airports")
    return spark.read.parquet(f"{out}/top_ranked_airports").orderBy("rank")


AIRPORT_NETWORK_REPORT_SQL = TOP_RANKED_AIRPORTS_SQL
