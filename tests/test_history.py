"""Flight history, validation, rotations, connections and the backtest against plain Python."""

from __future__ import annotations

import datetime
from collections import defaultdict, deque

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tarmac.operators import graph, rotations, versions
from tarmac.plans import history
from tarmac.plans.common import edges
from tests.conftest import assert_matches_sql, duck

DAY = datetime.date(2018, 5, 1)


def test_chains_follow_the_aircraft(spark):
    def flight(n, tail, origin, dest, arr, late):
        return (n, DAY, tail, origin, dest, datetime.datetime(2018, 5, 1, n), arr, late)

    rows = [
        flight(1, "N1", "A", "B", 20.0, None), flight(2, "N1", "B", "C", 30.0, 10.0), flight(2, "N1", "B", "C", 30.0, 10.0),
        flight(3, "N1", "C", "D", 15.0, 5.0), flight(4, "N1", "E", "F", 40.0, 9.0), flight(5, "N1", "F", "G", 16.0, 16.0),
        flight(6, "N1", "G", "H", None, 3.0), flight(7, "N1", "G", "H", 1.0, float("nan")), flight(8, None, "H", "A", 20.0, 20.0),
    ]
    table = spark.createDataFrame(rows, "FLIGHT_ID long, FL_DATE date, TAIL_NUM string, ORIGIN string, DEST string, SCHED_DEP_UTC timestamp, ARR_DELAY double, LATE_AIRCRAFT_DELAY double")
    found = rotations.late_aircraft_chains(table).select("FLIGHT_ID", "previous_flight_id", "first_flight_id", "position").collect()
    assert sorted(map(tuple, found)) == [(2, 1, 1, 1), (3, 2, 1, 2), (5, 4, 4, 1)]


def test_chains_match_sql(spark, medium_dir, odd_dir):
    for tables_dir in (medium_dir, odd_dir):
        assert_matches_sql(history.late_aircraft_chains(spark, tables_dir), tables_dir, history.LATE_AIRCRAFT_CHAINS_SQL)


def test_fewest_flights_equal_a_breadth_first_search(spark, small_dir):
    table = edges(spark, small_dir)
    onward = defaultdict(set)
    for src, dst in table.select("src", "dst").distinct().collect():
        onward[src].add(dst)
    expected = set()
    for start in list(onward):
        steps, queue = {start: 0}, deque([start])
        while queue:
            here = queue.popleft()
            for there in onward.get(here, ()):
                if there not in steps:
                    steps[there] = steps[here] + 1
                    queue.append(there)
        expected |= {(start, to, n) for to, n in steps.items() if n}
    found = [tuple(r) for r in graph.fewest_flights(table).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_validation_counts(spark, odd_dir):
    found = {(r.source_file, r.rule): (r.checked, r.failed) for r in history.flight_report_validation(spark, odd_dir).collect()}
    con = duck(odd_dir)
    files = [f for (f,) in con.execute("SELECT DISTINCT source_file FROM ontime").fetchall()]
    assert len(found) == 9 * len(files)
    statement = """
        SELECT source_file, count(*) FILTER (x), count(*) FILTER (x AND NOT (ORIGIN IN (SELECT iata FROM airports WHERE iata IS NOT NULL) AND DEST IN (SELECT iata FROM airports WHERE iata IS NOT NULL)))
        FROM (SELECT *, ORIGIN IS NOT NULL AND DEST IS NOT NULL AS x FROM ontime) GROUP BY 1"""
    for file, checked, failed in con.execute(statement).fetchall():
        assert found[file, "airports"] == (checked, failed)
    statement = """
        SELECT source_file, count(*) FILTER (x), count(*) FILTER (x AND (DEP_TIME < 1 OR DEP_TIME > 2400 OR DEP_TIME % 100 > 59))
        FROM (SELECT *, DEP_TIME IS NOT NULL AS x FROM ontime) GROUP BY 1"""
    for file, checked, failed in con.execute(statement).fetchall():
        assert found[file, "dep_time"] == (checked, failed)


def test_the_last_delivery_wins(spark):
    early, late = datetime.datetime(2018, 6, 1), datetime.datetime(2018, 7, 1)
    rows = [
        (DAY, "AA", 1, "A", "ontime", "x", None, late, None), (DAY, "AA", 1, "A", "extract", "x", 3, early, 5.0),
        (DAY, "AA", 2, "A", "extract", "x", 4, late, 1.0), (DAY, "AA", 2, "A", "extract", "x", 5, late, 2.0), (DAY, "AA", 2, "A", "archive", "z", 9, late, 3.0),
        (DAY, None, 3, "A", "ontime", "x", None, late, 4.0),
    ]
    table = spark.createDataFrame(rows, "FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, source string, source_file string, line_no long, delivered_at timestamp, ARR_DELAY double")
    found = versions.latest_deliveries(table).select("OP_CARRIER_FL_NUM", "source", "ARR_DELAY").collect()
    assert sorted(map(tuple, found)) == [(1, "ontime", None), (2, "extract", 2.0)]


def test_history_has_each_flight_once_and_repeats(spark, small_dir):
    table = history.consolidated_flight_history(spark, small_dir)
    key = F.struct("FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN")
    rows, flights, sources = table.agg(F.count("*"), F.count_distinct(key), F.count_distinct("source")).first()
    assert rows == flights and sources == 3
    assert history.consolidated_flight_history(spark, small_dir).exceptAll(table).isEmpty()


def test_backtest_equals_a_direct_fit(spark, small_dir):
    found = {(r.YEAR, r.MONTH): r for r in history.preflight_delay_backtest(spark, small_dir).collect()}
    current = duckdb.sql(f"""
        SELECT * FROM '{small_dir}/ontime.parquet'
        QUALIFY row_number() OVER (PARTITION BY FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN ORDER BY loaded_at DESC) = 1""").df()
    current = current[current.DEP_DELAY_NEW.notna()]
    months = sorted(set(zip(current.YEAR, current.MONTH)))
    assert sorted(found) == months[1:]
    for year, month in (months[1], months[-1]):
        earlier = current[(current.YEAR * 12 + current.MONTH) < year * 12 + month]
        own = current[(current.YEAR == year) & (current.MONTH == month)]
        carriers = sorted(set(earlier.OP_UNIQUE_CARRIER))

        def features(rows):
            numbers = rows[["DAY_OF_MONTH", "DAY_OF_WEEK", "DISTANCE"]].to_numpy(float)
            return np.hstack([numbers, np.array([[c == k for k in carriers] for c in rows.OP_UNIQUE_CARRIER], dtype=float)])

        fit = np.linalg.lstsq(features(earlier), earlier.DEP_DELAY_NEW.to_numpy(), rcond=None)[0]
        mean = earlier.DEP_DELAY_NEW.mean()
        predicted = np.where(own.OP_UNIQUE_CARRIER.isin(carriers), features(own) @ fit, mean)
        row = found[year, month]
        assert row.flights == len(own)
        assert np.isclose(row.rmse, np.sqrt(np.mean((own.DEP_DELAY_NEW - predicted) ** 2)), rtol=1e-6)
        assert np.isclose(row.baseline_rmse, np.sqrt(np.mean((own.DEP_DELAY_NEW - mean) ** 2)), rtol=1e-9)
