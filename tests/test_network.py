"""Route, graph and route-map queries against their SQL statement, plus hand-made cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tarmac.operators import graph, route_map, routes
from tarmac.plans import network
from tarmac.plans import routes as route_plans
from tests.conftest import assert_matches_sql, rows_of

SQL_QUERIES = [
    (name, getattr(mod, name), getattr(mod, name.upper() + "_SQL"))
    for mod, names in [
        (route_plans, ["flight_edges", "delayed_from_origin", "delayed_edges", "route_mean_delay_from_origin",
                       "route_trip_counts", "top_routes", "delayed_route_counts", "link_weights",
                       "approx_route_delay_percentiles", "delay_ranking_report"]),
        (network, ["airport_vertices", "airport_attribute_conflicts", "edges_without_vertex", "graph_size",
                   "airport_pagerank", "airport_pagerank_all_endpoints", "top_ranked_airports",
                   "route_motif_two_hop", "route_endpoints", "node_link_export", "airport_degree",
                   "adjacency_lists", "locate_airports", "route_map_data", "airport_network_report"]),
    ]
    for name in names
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
def test_query_matches_sql_on_odd_tables(spark, odd_dir, name, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


EDGE_SCHEMA = "delay double, src string, dst string, city_dst string, state_dst string"


def test_pagerank_golden_graph(spark):
    e = spark.createDataFrame(
        [(1.0, s, d, "x", "y") for s, d in [("1", "2"), ("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("3", "4")]],
        EDGE_SCHEMA,
    )
    v = spark.createDataFrame([(str(i),) for i in range(1, 5)], "id string")
    got = {r.id: r.pagerank for r in graph.pagerank(v, e).collect()}
    expected = {"1": 0.9330951869, "2": 0.8162244894, "3": 1.3175851368, "4": 0.9330951869}
    for k, value in expected.items():
        assert got[k] == pytest.approx(value, abs=1e-9)
    assert sum(got.values()) == pytest.approx(4.0)


def test_pagerank_ignores_edges_to_unknown_airports(spark):
    e = spark.createDataFrame([(1.0, "A", "B", "", ""), (1.0, "A", "Z", "", ""), (1.0, "B", "A", "", "")], EDGE_SCHEMA)
    v = spark.createDataFrame([("A",), ("B",)], "id string")
    got = {r.id: r.pagerank for r in graph.pagerank(v, e).collect()}
    assert got == pytest.approx({"A": 1.0, "B": 1.0})


def test_delayed_filters_drop_null_and_zero(spark):
    e = spark.createDataFrame([(None, "SFO", "A", "", ""), (0.0, "SFO", "A", "", ""), (1.0, "SFO", "A", "", "")], EDGE_SCHEMA)
    assert routes.delayed_edges(e).count() == 1
    assert routes.delayed_from_origin(e, "SFO").count() == 1
    assert routes.delayed_route_counts(spark, routes.delayed_edges(e), []).count() == 0


def test_trip_counts_count_zero_delays(spark):
    from tarmac.operators.rankings import route_trip_counts

    e = spark.createDataFrame([(None, "A", "B", "", ""), (0.0, "A", "B", "", ""), (5.0, "A", "B", "", "")], EDGE_SCHEMA)
    assert route_trip_counts(e).collect()[0].trips == 2


def test_link_weight_steps(spark):
    rc = spark.createDataFrame([("A", "B", n) for n in [1, 19, 20, 40]], "src string, dest string, count bigint")
    assert [r.value for r in routes.link_weights(rc).orderBy("count").collect()] == [1, 1, 2, 3]


def test_node_labels_merge_underscore_variants(spark):
    rc = spark.createDataFrame([("PHL", "A_1", 3), ("PHL", "A 1", 25), ("PHL", "a 1", 1)], "src string, dest string, count bigint")
    names = sorted(r.name for r in route_map.route_endpoints(rc).collect())
    assert names == ["A 1", "PHL", "a 1"]
    doc = route_map.node_link_export(rc).collect()[0]
    parsed = json.loads(doc.document)
    assert [n["name"] for n in parsed["nodes"]] == ["A 1", "PHL", "a 1"]
    assert parsed["links"] == [
        {"source": 1, "target": 0, "value": 1},
        {"source": 1, "target": 0, "value": 2},
        {"source": 1, "target": 2, "value": 1},
    ]
    assert doc.document.startswith('{"nodes":[{"name":"A 1"}')
    degree = {r.airport: r.degree for r in route_map.airport_degree(rc).collect()}
    assert sum(degree.values()) == 2 * 3


def test_locate_airports_missing_and_duplicated_codes(spark):
    airports = spark.createDataFrame(
        [("AAA", " 10.5 ", "-20"), ("AAA", "9.0", "-21"), ("BBB", "N/A", "1"), ("CCC", "", "2"), ("DDD", "1.5d", "3")],
        "iata string, latitude string, longitude string",
    )
    names = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",), ("EEE",)], "name string")
    got = {r.name: (r.longitude, r.latitude) for r in route_map.locate_airports(names, airports).collect()}
    assert got == {"AAA": (-21.0, 9.0), "BBB": (None, None), "CCC": (None, None), "DDD": (None, None),
                   "EEE": (None, None)}


def test_vertices_take_smallest_spelling_and_report_conflicts(spark):
    trips = spark.createDataFrame(
        [("A", "Zed", "S1"), ("A", "Ay", "S2"), ("A", "Ay", "S2"), ("B", "Bee", "S3")],
        "src string, city_src string, state_src string",
    )
    v = {r.id: (r.City, r.State) for r in graph.airport_vertices(trips).collect()}
    assert v == {"A": ("Ay", "S2"), "B": ("Bee", "S3")}
    c = graph.airport_attribute_conflicts(trips).collect()
    assert [(r.id, r.variants, r.labels) for r in c] == [("A", 2, ["Ay, S2", "Zed, S1"])]


def test_top_routes_tie_at_the_cut_goes_to_smaller_codes(spark):
    from tarmac.operators.rankings import top_routes

    counts = spark.createDataFrame(
        [("B", "A", 5), ("A", "C", 5), ("A", "B", 5), ("C", "A", 1)], "src string, dst string, trips bigint"
    )
    got = [(r["rank"], r.src, r.dst) for r in top_routes(counts, k=2).collect()]
    assert got == [(1, "A", "B"), (2, "A", "C")]


def test_destination_only_airport_has_no_vertex_but_its_edges_are_reported(spark):
    e = spark.createDataFrame(
        [(1.0, "A", "B", "", ""), (0.0, "B", "A", "", ""), (2.0, "A", "Z", "", ""), (3.0, "B", "Z", "", "")],
        EDGE_SCHEMA,
    )
    trips = e.select("src", F.lit("c").alias("city_src"), F.lit("s").alias("state_src"))
    ids = sorted(r.id for r in graph.airport_vertices(trips).collect())
    assert ids == ["A", "B"]
    missing = {r.airport: r.edges for r in graph.edges_without_vertex(e).collect()}
    assert missing == {"Z": 2}
    size = graph.graph_size(e).first()
    assert (size.vertices, size.edges) == (2, 4)


def test_stored_edges_are_read_until_the_flights_change(spark, small_dir, tmp_path):
    """Route queries read the edges that were stored, and derive them anew after a change of the flights."""
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    flights.write.parquet(f"{tmp_path}/ontime.parquet")

    def reads_edges() -> bool:
        return any("/flight_edges/" in name for name in route_plans.delayed_edges(spark, str(tmp_path)).inputFiles())

    before = rows_of(route_plans.delayed_edges(spark, str(tmp_path)))
    assert before and not reads_edges()
    stored = route_plans.flight_edges(spark, str(tmp_path))
    assert rows_of(stored.where("delay > 0")) == before
    assert reads_edges() and rows_of(route_plans.delayed_edges(spark, str(tmp_path))) == before
    flights.write.mode("append").parquet(f"{tmp_path}/ontime.parquet")
    assert not reads_edges()
    assert rows_of(route_plans.delayed_edges(spark, str(tmp_path))) == sorted(before * 2, key=repr)
