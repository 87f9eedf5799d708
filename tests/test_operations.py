"""Air traffic, connections, trips, punctuality and closures against SQL and hand-made flights."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import graph, preflight, punctuality, traffic
from tarmac.plans import operations
from tarmac.plans.common import edges
from tests.conftest import assert_matches_sql

QUERIES = ["hourly_air_traffic", "missed_connections", "earliest_arrivals", "delay_dashboard_table", "restated_monthly_punctuality",
           "recommended_services", "preflight_delay_features"]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, small_dir, odd_dir, name):
    for tables_dir in (small_dir, odd_dir):
        assert_matches_sql(getattr(operations, name)(spark, tables_dir), tables_dir, getattr(operations, f"{name.upper()}_SQL"))


def test_trips_change_planes_only_with_enough_time(spark):
    day = dt.date(2018, 5, 1)
    at = lambda h, m=0: dt.datetime(2018, 5, 1, h, m)
    # Made-up timetable: B to C leaves 44 and 45 minutes after the arrival from A; a slow direct flight arrives last.
    rows = [(1, day, "A", "B", at(8), at(9)), (2, day, "B", "C", at(9, 44), at(10)), (3, day, "B", "C", at(9, 45), at(11)),
            (4, day, "A", "C", at(6), at(12)), (5, day, "A", "D", at(6), at(11, 30)), (6, day, "C", "D", at(11, 45), at(11, 50)), (1, day, "A", "B", at(8), at(9))]
    table = spark.createDataFrame(rows, "FLIGHT_ID long, FL_DATE date, ORIGIN string, DEST string, SCHED_DEP_UTC timestamp, SCHED_ARR_UTC timestamp")
    found = {(r.src, r.dst): (r.arrival, r.flights) for r in traffic.earliest_arrivals(table).collect()}
    assert found[("A", "C")] == (at(11), 2) and found[("A", "D")] == (at(11, 30), 1) and found[("B", "D")] == (at(11, 50), 2)
    later = {(r.src, r.dst): r.arrival for r in traffic.earliest_arrivals(table, change_minutes=46).collect()}
    assert later[("A", "C")] == at(12) and all(later[pair] >= found[pair][0] for pair in later)


def test_trips_through_flights_that_land_before_they_leave(spark):
    day = dt.date(2018, 5, 1)
    at = lambda h, m=0: dt.datetime(2018, 5, 1, h, m)
    # Made-up timetable: the flight from B lands hours before it leaves, and six more changes follow from A.
    rows = [(1, day, "B", "C", at(12), at(6)), (2, day, "A", "B", at(10), at(11)), (3, day, "C", "D", at(7), at(8))]
    rows += [(10 + i, day, "DEFGHIJ"[i], "DEFGHIJ"[i + 1], at(9 + i), at(9 + i, 10)) for i in range(6)]
    table = spark.createDataFrame(rows, "FLIGHT_ID long, FL_DATE date, ORIGIN string, DEST string, SCHED_DEP_UTC timestamp, SCHED_ARR_UTC timestamp")
    found = {(r.src, r.dst): (r.arrival, r.flights) for r in traffic.earliest_arrivals(table).collect()}
    assert found[("A", "D")] == (at(8), 3) and found[("A", "J")] == (at(14, 10), 9)


def test_features_see_only_other_flights_of_the_day_before_the_cutoff(spark):
    at = lambda day, h, m=0: dt.datetime(2018, 5, day, h, m)
    # Made-up flights around the cutoff of flight 1, 10:00 on the 2nd; flight 9 itself left before its own cutoff.
    rows = [
        (1, "N1", "A", "X", at(2, 12), at(2, 13), 7.0, 7.0), (2, "N1", "A", "X", at(2, 8), at(2, 9, 50), 10.0, 10.0), (3, "N1", "A", "Y", at(2, 8), at(2, 9, 50), 20.0, 11.0),
        (4, "N2", "A", "X", at(1, 9, 30), at(1, 11), 30.0, 5.0), (5, "N2", "A", "X", at(1, 9, 30), at(1, 11), 31.0, 5.0), (6, None, "A", "X", at(2, 9), at(2, 9, 30), None, None),
        (9, None, "B", "Z", at(4, 12), at(4, 13), -130.0, -190.0),
    ]
    table = spark.createDataFrame(rows, "FLIGHT_ID long, TAIL_NUM string, ORIGIN string, OP_UNIQUE_CARRIER string, SCHED_DEP_UTC timestamp, SCHED_ARR_UTC timestamp, DEP_DELAY double, ARR_DELAY double")
    found = {r.FLIGHT_ID: tuple(r)[3:] for r in preflight.preflight_features(table.union(table)).collect()}
    assert found[1] == (10.0, 3, (10 + 20 + 31) / 3, (10 + 31) / 2)
    assert found[9] == (None, 0, None, None) and found[4] == (None, 0, None, None)
    assert len(found) == len(rows)


def test_services_with_few_flights_have_no_rank(spark):
    rows = [(1, 2, "AA", "A", "B", 2400, 0.0, -9.0), (1, 2, "AA", "A", "B", 5, 5.0, 4.0), (1, 2, "BB", "A", "C", 10, 0.0, 0.0), (1, 2, "CC", "A", "B", 5, 10.0, 3.0), (1, 2, "CC", "A", "B", 1275, 0.0, 3.0)]
    table = spark.createDataFrame(rows, "ORIGIN_CITY_MARKET_ID int, DEST_CITY_MARKET_ID int, OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, DEP_TIME int, DEP_DELAY double, ARR_DELAY double")
    found = sorted((r.OP_UNIQUE_CARRIER, r.part_of_day, r.flights, r.mean_delay, r.rank) for r in punctuality.recommended_services(table, min_flights=2).collect())
    assert found == [("AA", 0, 2, 2.0, 1), ("BB", 0, 1, 0.0, None), ("CC", 3, 1, 3.0, None)]


def test_closures_equal_a_search_without_the_airport(spark, small_dir):
    routes = {(r.src, r.dst) for r in edges(spark, small_dir).select("src", "dst").distinct().collect()}
    airports = {a for route in routes for a in route}

    def steps(closed=None):
        onward = {}
        for src, dst in routes:
            if closed not in (src, dst):
                onward.setdefault(src, []).append(dst)
        found = {}
        for start in airports - {closed}:
            reached, layer, number = {start}, [start], 0
            while layer:
                number += 1
                layer = {b for a in layer for b in onward.get(a, ())} - reached
                reached |= layer
                found.update({(start, b): number for b in layer})
        return found

    usual = steps()
    found = {r.airport: (r.pairs_cut, r.pairs_longer) for r in operations.airport_closure_impact(spark, small_dir).collect()}
    assert found.keys() == airports
    for closed in sorted(airports)[::25]:
        now = steps(closed)
        others = {pair: n for pair, n in usual.items() if closed not in pair}
        assert found[closed] == (sum(pair not in now for pair in others), sum(now.get(pair, 0) > n for pair, n in others.items()))
    assert graph.closure_impact(edges(spark, small_dir).where("false")).collect() == []
