"""Physical plans keep the properties the queries rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tarmac.operators import cleaning, versions
from tarmac.plans import flights, network, operations, routes
from tarmac.sources.tables import read_flights


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def small_dir(small_dir, tmp_path) -> str:
    """The tables under a path of their own, for which no other test has stored edges."""
    (tmp_path / "tables").symlink_to(small_dir)
    return str(tmp_path / "tables")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(flights.top_delay_carriers(spark, small_dir))
    assert "PushedFilters: [IsNotNull(CARRIER_DELAY)" in plan
    assert "ReadSchema: struct<OP_UNIQUE_CARRIER:string,DEP_DELAY_NEW:double,CARRIER_DELAY" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan


def test_origin_and_delay_predicates_are_pushed(spark, small_dir):
    plan = _plan(routes.delayed_route_counts(spark, small_dir))
    assert "EqualTo(ORIGIN,PHL)" in plan and "GreaterThan(DEP_DELAY_NEW,0.0)" in plan
    assert "partial_count" in plan


def test_latest_versions_limit_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(versions.latest_versions(read_flights(spark, small_dir)))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:] and plan.count("Exchange") == 1


def test_profiles_read_each_column_once(spark, small_dir):
    assert _plan(flights.correlation_matrix(spark, small_dir)).count("ontime.parquet") == 1
    plan = _plan(flights.describe_columns(spark, small_dir))
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    report = ["YEAR", "FL_DATE", "ORIGIN", "DEST_CITY_NAME", "LATE_AIRCRAFT_DELAY"]
    for name in report:
        # Each report column is read by exactly one of the scans (the cause columns also feed the cleaning filter).
        hits = sum(f"{name}:" in schema for schema in schemas)
        assert hits == (len(schemas) if name == "LATE_AIRCRAFT_DELAY" else 1)
    # Text stats are one global aggregate: no grouping key, so nothing is sorted.
    assert all("key=[]" in line for line in plan.splitlines() if "SortAggregate" in line)


def test_map_queries_read_checkpointed_route_counts(spark, small_dir):
    for df in (network.node_link_export(spark, small_dir), network.route_map_data(spark, small_dir)):
        assert "ontime.parquet" not in _plan(df)


def test_pagerank_iterations_run_on_checkpointed_routes(spark, small_dir):
    assert "ontime.parquet" not in _plan(network.airport_pagerank(spark, small_dir))


def test_graph_queries_read_the_flights_once(spark, small_dir):
    assert _plan(network.edges_without_vertex(spark, small_dir)).count("ontime.parquet") == 1
    assert "ontime.parquet" not in _plan(network.route_motif_two_hop(spark, small_dir))


def test_vertex_spellings_are_deduplicated_before_picking_the_smallest(spark, small_dir):
    plan = _plan(network.airport_vertices(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "HashAggregate(keys=[src" in plan and "Window" in plan


def test_whole_rows_are_shuffled_before_tasks_gather_them(spark, small_dir):
    """Sorting or hashing an input split first would take memory, or spill, by the size of the split."""
    table = read_flights(spark, small_dir)
    named = table.withColumnRenamed("loaded_at", "delivered_at").withColumn("source", F.lit("ontime")).withColumn("line_no", F.lit(1))
    for found in (cleaning.dedupe_rows(table), versions.latest_deliveries(named), versions.revision_audit(table)):
        plan = _plan(found)
        assert plan.count("Exchange") == 1
        assert plan.index("Exchange") > max(plan.rfind("HashAggregate"), plan.rfind("Sort ["))


def test_merge_shuffles_flights_once(spark, small_dir, tmp_path, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (plans.append((path, self._df)), write(self, path, *a, **k))[1])
    versions.merge_latest(spark, read_flights(spark, small_dir), str(tmp_path / "table"))
    plan = next(_plan(rows) for path, rows in plans if "/data/run=" in path)
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(flight_month" in plan


def test_trips_shuffle_the_timetable_once(spark, small_dir):
    assert _plan(operations.earliest_arrivals(spark, small_dir)).count("Exchange") == 1
