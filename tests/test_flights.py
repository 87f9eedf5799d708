"""Flight-table queries against their SQL statement, on regular and odd tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning, profile, rankings
from tarmac.plans import flights
from tests.conftest import assert_matches_sql

SQL_QUERIES = [
    ("clean_flights", flights.clean_flights, flights.CLEAN_FLIGHTS_SQL),
    ("cleaning_counts", flights.cleaning_counts, flights.CLEANING_COUNTS_SQL),
    ("model_table", flights.model_table, flights.MODEL_TABLE_SQL),
    ("trip_table", flights.trip_table, flights.TRIP_TABLE_SQL),
    ("carrier_delay_totals", flights.carrier_delay_totals, flights.CARRIER_DELAY_TOTALS_SQL),
    ("top_delay_carriers", flights.top_delay_carriers, flights.TOP_DELAY_CARRIERS_SQL),
    ("monthly_carrier_delay_totals", flights.monthly_carrier_delay_totals, flights.MONTHLY_CARRIER_DELAY_TOTALS_SQL),
    ("dedupe_flight_rows", flights.dedupe_flight_rows, flights.DEDUPE_FLIGHT_ROWS_SQL),
    ("preview_rows", flights.preview_rows, flights.PREVIEW_ROWS_SQL),
    ("period_extract", flights.period_extract, flights.PERIOD_EXTRACT_SQL),
    ("describe_columns", flights.describe_columns, flights.DESCRIBE_COLUMNS_SQL),
    ("correlation_matrix", flights.correlation_matrix, flights.CORRELATION_MATRIX_SQL),
    ("upsert_flight_records", flights.upsert_flight_records, flights.UPSERT_FLIGHT_RECORDS_SQL),
    ("flight_revision_audit", flights.flight_revision_audit, flights.FLIGHT_REVISION_AUDIT_SQL),
    ("delay_cause_breakdown", flights.delay_cause_breakdown, flights.DELAY_CAUSE_BREAKDOWN_SQL),
    ("origin_on_time_rate", flights.origin_on_time_rate, flights.ORIGIN_ON_TIME_RATE_SQL),
    ("carrier_on_time_trend", flights.carrier_on_time_trend, flights.CARRIER_ON_TIME_TREND_SQL),
    ("route_on_time_rate", flights.route_on_time_rate, flights.ROUTE_ON_TIME_RATE_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
def test_query_matches_sql_on_odd_tables(spark, odd_dir, name, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES[:8], ids=[q[0] for q in SQL_QUERIES[:8]])
def test_query_matches_sql(spark, small_dir, name, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


def test_clean_rejects_null_and_nan(spark):
    rows = [(1.0, 1.0, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1.0, 1.0),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "CARRIER_DELAY double, WEATHER_DELAY double, NAS_DELAY double, "
                                     "SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double")
    assert cleaning.clean_flights(df).count() == 1
    counts = cleaning.cleaning_counts(df).collect()[0]
    assert (counts.rows_before, counts.rows_after) == (4, 1)


def test_clean_filter_reaches_the_scan(spark, small_dir):
    plan = flights.carrier_delay_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "isnotnull(CARRIER_DELAY)" in plan.replace("IsNotNull(CARRIER_DELAY)", "isnotnull(CARRIER_DELAY)")
    assert "ReadSchema: struct<OP_UNIQUE_CARRIER:string,DEP_DELAY_NEW:double,CARRIER_DELAY" in plan


def test_city_name_cuts_at_first_comma(spark):
    df = spark.createDataFrame([("Aa/Bb, CC",), ("Aa",), ("",), (None,)], "c string")
    from tarmac.functions import city_name

    assert [r[0] for r in df.select(city_name("c")).collect()] == ["Aa/Bb", "Aa", "", None]


def test_top_k_tie_goes_to_smaller_code(spark):
    totals = spark.createDataFrame([("B", 5.0), ("A", 5.0), ("C", 1.0), ("D", None)], "OP_UNIQUE_CARRIER string, total_delay double")
    got = rankings.top_delay_carriers(totals, k=1).collect()
    assert [(r["rank"], r.OP_UNIQUE_CARRIER) for r in got] == [(1, "A")]
    got = rankings.top_delay_carriers(totals, k=10).collect()
    assert [r.OP_UNIQUE_CARRIER for r in got] == ["A", "B", "C", "D"]


def test_correlation_is_null_for_constant_and_pairwise_for_nulls(spark):
    from tarmac.operators.profile import correlation_matrix

    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 6.0, 5.0), (None, 8.0, 5.0), (5.0, 10.0, 5.0)],
        "a double, b double, k double",
    )
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert r[("a", "k")] is None and r[("k", "k")] is None
    assert r[("a", "a")] == 1.0
    assert r[("a", "b")] == r[("b", "a")] == pytest.approx(1.0)


def test_describe_handles_nan_and_empty(spark):
    from tarmac.operators.profile import describe_columns

    df = spark.createDataFrame([(1.0, None, "b"), (float("nan"), None, "A")], "x double, y double, s string")
    got = {r.column_name: r for r in describe_columns(df, ["x", "y", "s"]).collect()}
    assert got["x"].value_count == 2 and str(got["x"].max_value) == "nan" and got["x"].min_value == 1.0
    assert got["y"].value_count == 0 and got["y"].mean is None
    assert (got["s"].text_min, got["s"].text_max) == ("A", "b")


def test_upsert_is_idempotent_and_never_goes_back(spark, tmp_path):
    from tarmac.operators.versions import merge_latest

    schema = ("FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
              "ARR_DELAY double, loaded_at timestamp")
    import datetime as dt

    d = dt.date(2019, 1, 1)
    old = (d, "AA", 1, "ATL", 5.0, dt.datetime(2019, 2, 1))
    new = (d, "AA", 1, "ATL", 9.0, dt.datetime(2019, 3, 1))
    other = (d, "AA", 2, "ATL", 1.0, dt.datetime(2019, 2, 1))
    table = str(tmp_path / "current")
    merge_latest(spark, spark.createDataFrame([new, other], schema), table)
    merge_latest(spark, spark.createDataFrame([old], schema), table)
    out = merge_latest(spark, spark.createDataFrame([new, old, new], schema), table)
    got = sorted((r.OP_CARRIER_FL_NUM, r.ARR_DELAY) for r in out.collect())
    assert got == [(1, 9.0), (2, 1.0)]


def test_revision_audit_on_odd_rows(spark):
    from tarmac.operators.versions import revision_audit
    import datetime as dt

    schema = ("FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
              "ARR_DELAY double, loaded_at timestamp")
    d = dt.date(2019, 1, 1)
    rows = [
        (d, "AA", 1, "ATL", 5.0, dt.datetime(2019, 2, 1)),
        (d, "AA", 1, "ATL", 5.0, dt.datetime(2019, 2, 1)),
        (d, "AA", 1, "ATL", 12.0, dt.datetime(2019, 4, 1)),
        (d, "AA", 2, "ATL", None, dt.datetime(2019, 2, 1)),
        (d, "AA", 2, "ATL", 3.0, dt.datetime(2019, 3, 1)),
        (d, "AA", 3, "ATL", 3.0, dt.datetime(2019, 3, 1)),
    ]
    got = {r.OP_CARRIER_FL_NUM: r for r in revision_audit(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {1, 2}
    assert (got[1].versions, got[1].rows, got[1].arr_delay_change) == (2, 3, 7.0)
    assert got[2].arr_delay_change is None


def test_approx_distinct_routes_within_five_percent(spark, medium_dir):
    exact = {
        r[0]: r[1]
        for r in spark.read.parquet(f"{medium_dir}/ontime.parquet")
        .groupBy("OP_UNIQUE_CARRIER")
        .agg(F.count_distinct("ORIGIN", "DEST"))
        .collect()
    }
    est = {r[0]: r[1] for r in flights.approx_distinct_routes_per_carrier(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    for code, n in exact.items():
        assert abs(est[code] - n) <= 0.05 * n


def test_correlation_of_odd_columns(spark):
    """Made-up columns: nulls in different rows, a constant, a large offset, NaN, and rows spread over tasks."""
    rows = [(float(i), 1e9 + i * i, 0.1, None if i % 3 else -float(i), float("nan") if i == 5 else 1.0 * i) for i in range(60)]
    names = ["a", "b", "same", "some", "odd"]
    table = spark.createDataFrame(rows, "a double, b double, same double, some double, odd double").repartition(5)
    found = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(table, names).collect()}
    values = np.array([r[:2] for r in rows])
    assert found["a", "b"] == found["b", "a"] == pytest.approx(np.corrcoef(values.T)[0, 1], abs=1e-9)
    assert found["a", "some"] == pytest.approx(-1) and found["a", "a"] == found["some", "some"] == 1
    assert all(found[pair] is None for pair in found if "same" in pair)
    assert math.isnan(found["a", "odd"])
    alone = profile.correlation_matrix(table.limit(1), names).collect()
    assert len(alone) == 25 and all(r.r is None for r in alone)
