"""Queries over the flight table: cleaning, shaping, profiles, carrier rankings and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cleaning, profile, rankings, sketches, versions
from tarmac.plans.common import CLEAN_PREDICATE_SQL, CLEANED_SQL, TRIPS_SQL, cleaned
from tarmac.schema import FLIGHT_NAMES, REPORT_NAMES
from tarmac.session import job_dir, run_dir
from tarmac.sources.tables import period_extract as _period, read_flights

_ALL = ", ".join(FLIGHT_NAMES)


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights, written as a table in a new run folder and read back."""
    out = f"{run_dir(spark, 'clean_flights', tables_dir)}/cleaned"
    cleaned(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


CLEAN_FLIGHTS_SQL = CLEANED_SQL


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_counts(read_flights(spark, tables_dir))


CLEANING_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE {CLEAN_PREDICATE_SQL})::BIGINT AS rows_after
FROM ontime
"""


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.model_table(cleaned(spark, tables_dir))


MODEL_TABLE_SQL = f"""
SELECT DAY_OF_MONTH::DOUBLE AS DAY_OF_MONTH, DAY_OF_WEEK::DOUBLE AS DAY_OF_WEEK, OP_UNIQUE_CARRIER,
       DEP_DELAY_NEW, AIR_TIME, DISTANCE, CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY,
       LATE_AIRCRAFT_DELAY
FROM ontime WHERE {CLEAN_PREDICATE_SQL}
"""


def trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.trip_table(cleaned(spark, tables_dir))


TRIP_TABLE_SQL = TRIPS_SQL


def carrier_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.carrier_delay_totals(cleaned(spark, tables_dir))


CARRIER_DELAY_TOTALS_SQL = f"""
SELECT OP_UNIQUE_CARRIER, sum(DEP_DELAY_NEW) AS total_delay
FROM ontime WHERE {CLEAN_PREDICATE_SQL} GROUP BY OP_UNIQUE_CARRIER
"""


def top_delay_carriers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The flagship ranking: the ``k`` carriers with the most departure delay."""
    return rankings.top_delay_carriers(rankings.carrier_delay_totals(cleaned(spark, tables_dir)), k)


TOP_DELAY_CARRIERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_delay DESC NULLS LAST, OP_UNIQUE_CARRIER))::INTEGER AS rank,
       OP_UNIQUE_CARRIER, total_delay
FROM ({CARRIER_DELAY_TOTALS_SQL}) t
ORDER BY rank LIMIT 10
"""


def monthly_carrier_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.monthly_carrier_delay_totals(cleaned(spark, tables_dir))


MONTHLY_CARRIER_DELAY_TOTALS_SQL = f"""
SELECT YEAR, MONTH, OP_UNIQUE_CARRIER, sum(DEP_DELAY_NEW) AS total_delay, count(*)::BIGINT AS flights
FROM ontime WHERE {CLEAN_PREDICATE_SQL} GROUP BY YEAR, MONTH, OP_UNIQUE_CARRIER
"""


def dedupe_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_rows(read_flights(spark, tables_dir))


DEDUPE_FLIGHT_ROWS_SQL = f"SELECT DISTINCT {_ALL} FROM ontime"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return cleaning.preview_rows(cleaned(spark, tables_dir), n)


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, loaded_at))::INTEGER
         AS position, {_ALL}
FROM ontime WHERE {CLEAN_PREDICATE_SQL}
ORDER BY position LIMIT 50
"""


def period_extract(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 1) -> DataFrame:
    return _period(read_flights(spark, tables_dir), year, month)


PERIOD_EXTRACT_SQL = f"SELECT {', '.join(REPORT_NAMES)} FROM ontime WHERE YEAR = 2019 AND MONTH = 1"


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_columns(cleaned(spark, tables_dir))


def _describe_sql() -> str:
    parts = []
    text = {"FL_DATE", "OP_UNIQUE_CARRIER", "ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR", "DEST",
            "DEST_CITY_NAME", "DEST_STATE_ABR"}
    for name in REPORT_NAMES:
        if name in text:
            if name == "FL_DATE":
                lo, hi = f"strftime(min({name}), '%Y-%m-%d')", f"strftime(max({name}), '%Y-%m-%d')"
            else:
                lo, hi = f"min({name})", f"max({name})"
            parts.append(
                f"SELECT '{name}' AS column_name, count({name})::BIGINT AS value_count, NULL::DOUBLE AS mean, "
                f"NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, "
                f"{lo}::VARCHAR AS text_min, {hi}::VARCHAR AS text_max FROM c"
            )
        else:
            x = f"{name}::DOUBLE"
            parts.append(
                f"SELECT '{name}' AS column_name, count({name})::BIGINT AS value_count, avg({x}) AS mean, "
                f"stddev_samp({x}) AS stddev, min({x}) AS min_value, max({x}) AS max_value, "
                f"NULL::VARCHAR AS text_min, NULL::VARCHAR AS text_max FROM c"
            )
    return f"WITH c AS ({CLEANED_SQL})\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(cleaning.model_table(cleaned(spark, tables_dir)))


def _correlation_sql() -> str:
    from tarmac.schema import MODEL_NUMERIC_COLUMNS as cols

    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                r = f"CASE WHEN regr_sxx({a}::DOUBLE, {a}::DOUBLE) > 0 THEN 1.0 END"
            else:
                p, q = sorted([a, b], key=cols.index)
                sxx, syy, sxy = (f"regr_sxx({q}::DOUBLE, {p}::DOUBLE)", f"regr_syy({q}::DOUBLE, {p}::DOUBLE)",
                                 f"regr_sxy({q}::DOUBLE, {p}::DOUBLE)")
                r = f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({r})::DOUBLE AS r FROM c")
    return f"WITH c AS ({CLEANED_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def upsert_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery of the flight table into the current-version table and return it."""
    table = job_dir(spark, "upsert_flight_records", tables_dir)
    return versions.merge_latest(spark, read_flights(spark, tables_dir), table)


UPSERT_FLIGHT_RECORDS_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN
                               ORDER BY loaded_at DESC) AS rn
  FROM ontime) WHERE rn = 1
"""


def flight_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.revision_audit(read_flights(spark, tables_dir))


FLIGHT_REVISION_AUDIT_SQL = """
WITH v AS (
  SELECT FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, loaded_at, count(*) AS n,
         max(ARR_DELAY) AS arr_delay
  FROM ontime GROUP BY ALL),
f AS (
  SELECT FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, count(*)::BIGINT AS versions,
         sum(n)::BIGINT AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM v GROUP BY ALL HAVING count(*) >= 2)
SELECT f.*, last.arr_delay - first.arr_delay AS arr_delay_change
FROM f
JOIN v AS first USING (FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN)
JOIN v AS last USING (FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN)
WHERE first.loaded_at = f.first_loaded_at AND last.loaded_at = f.last_loaded_at
"""


def approx_distinct_routes_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes(read_flights(spark, tables_dir))


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of delay by cause per carrier over cleaned flights, with shares."""
    return rankings.delay_cause_breakdown(cleaned(spark, tables_dir))


DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH c AS ({CLEANED_SQL}),
s AS (
  SELECT OP_UNIQUE_CARRIER, 'carrier' AS cause, sum(CARRIER_DELAY) AS minutes FROM c GROUP BY 1
  UNION ALL SELECT OP_UNIQUE_CARRIER, 'weather', sum(WEATHER_DELAY) FROM c GROUP BY 1
  UNION ALL SELECT OP_UNIQUE_CARRIER, 'nas', sum(NAS_DELAY) FROM c GROUP BY 1
  UNION ALL SELECT OP_UNIQUE_CARRIER, 'security', sum(SECURITY_DELAY) FROM c GROUP BY 1
  UNION ALL SELECT OP_UNIQUE_CARRIER, 'late_aircraft', sum(LATE_AIRCRAFT_DELAY) FROM c GROUP BY 1)
SELECT OP_UNIQUE_CARRIER, cause, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY OP_UNIQUE_CARRIER) <> 0
            THEN minutes / sum(minutes) OVER (PARTITION BY OP_UNIQUE_CARRIER) END AS share
FROM s
"""


def origin_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time departure rate per origin over the current version of every flight."""
    return rankings.origin_on_time_rate(versions.latest_versions(read_flights(spark, tables_dir)))


ORIGIN_ON_TIME_RATE_SQL = f"""
SELECT YEAR, MONTH, ORIGIN, count(*)::BIGINT AS flights, count(DEP_DELAY)::BIGINT AS departed,
       count(*) FILTER (WHERE DEP_DEL15 = 0)::BIGINT AS on_time,
       CASE WHEN count(DEP_DELAY) > 0 THEN (count(*) FILTER (WHERE DEP_DEL15 = 0)) / count(DEP_DELAY) END
         AS on_time_rate
FROM ({UPSERT_FLIGHT_RECORDS_SQL}) GROUP BY YEAR, MONTH, ORIGIN
"""


def carrier_on_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time arrival rate per carrier over current flight versions, with month-on-month change."""
    return rankings.carrier_on_time_trend(versions.latest_versions(read_flights(spark, tables_dir)))


CARRIER_ON_TIME_TREND_SQL = f"""
WITH m AS (
  SELECT YEAR, MONTH, OP_UNIQUE_CARRIER, count(*)::BIGINT AS flights, count(ARR_DEL15)::BIGINT AS arrived,
         count(*) FILTER (WHERE ARR_DEL15 = 0)::BIGINT AS on_time
  FROM ({UPSERT_FLIGHT_RECORDS_SQL}) GROUP BY YEAR, MONTH, OP_UNIQUE_CARRIER),
r AS (SELECT *, CASE WHEN arrived > 0 THEN on_time / arrived END AS on_time_rate FROM m)
SELECT *, on_time_rate - lag(on_time_rate) OVER (PARTITION BY OP_UNIQUE_CARRIER ORDER BY YEAR, MONTH) AS rate_change
FROM r
"""


def route_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time arrival rate per directed route over current flight versions."""
    return rankings.route_on_time_rate(versions.latest_versions(read_flights(spark, tables_dir)))


ROUTE_ON_TIME_RATE_SQL = f"""
SELECT YEAR, MONTH, ORIGIN AS src, DEST AS dst, count(*)::BIGINT AS flights, count(ARR_DEL15)::BIGINT AS arrived,
       count(*) FILTER (WHERE ARR_DEL15 = 0)::BIGINT AS on_time,
       CASE WHEN count(ARR_DEL15) > 0 THEN (count(*) FILTER (WHERE ARR_DEL15 = 0)) / count(ARR_DEL15) END
         AS on_time_rate
FROM ({UPSERT_FLIGHT_RECORDS_SQL}) GROUP BY YEAR, MONTH, ORIGIN, DEST
"""
