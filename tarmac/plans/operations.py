"""Queries on how the flight network runs: air traffic, connections, trips, punctuality, closures and advance signs of delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import graph, preflight, punctuality, traffic, versions
from tarmac.plans.common import edges
from tarmac.session import kept_output
from tarmac.sources.tables import read_flights, read_table


def hourly_air_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the most flights in the air at once and the NAS delay of those that took off."""
    return traffic.hourly_air_traffic(read_table(spark, tables_dir, "aircraft_flights"))


HOURLY_AIR_TRAFFIC_SQL = """
WITH f AS (
  SELECT DISTINCT ON (FLIGHT_ID) epoch_us(SCHED_DEP_UTC) + round(DEP_DELAY * 60000000)::BIGINT AS up,
         epoch_us(SCHED_ARR_UTC) + round(ARR_DELAY * 60000000)::BIGINT AS down,
         CASE WHEN NAS_DELAY IS NULL OR isnan(NAS_DELAY) THEN 0 ELSE NAS_DELAY END AS nas
  FROM aircraft_flights
  WHERE DEP_DELAY IS NOT NULL AND NOT isnan(DEP_DELAY) AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)),
h AS (
  SELECT *, unnest(range(up // 3600000000, (down - 1) // 3600000000 + 1)) * 3600000000 AS starts FROM f WHERE up < down),
m AS (SELECT DISTINCT starts, greatest(up, starts) AS moment FROM h),
n AS (SELECT m.starts, moment, count(*) AS in_air FROM m JOIN h ON h.starts = m.starts AND up <= moment AND moment < down GROUP BY ALL),
p AS (SELECT starts, max(in_air) AS peak, arg_max(moment, (in_air, -moment)) AS peak_at FROM n GROUP BY starts),
d AS (SELECT starts, count(*) FILTER (WHERE up >= starts) AS departures,
             coalesce(sum(nas) FILTER (WHERE up >= starts), 0)::DOUBLE AS nas_delay FROM h GROUP BY starts)
SELECT make_timestamp(starts) AS hour, peak, make_timestamp(peak_at) AS peak_at, departures, nas_delay
FROM p JOIN d USING (starts)
"""


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, how often delays or cancellations break a change between flights."""
    return traffic.missed_connections(read_table(spark, tables_dir, "aircraft_flights"))


MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT DISTINCT ON (FLIGHT_ID) *, CASE WHEN NOT isnan(DEP_DELAY) THEN epoch_us(SCHED_DEP_UTC) + DEP_DELAY * 60000000 END AS went,
         CASE WHEN NOT isnan(ARR_DELAY) THEN epoch_us(SCHED_ARR_UTC) + ARR_DELAY * 60000000 END AS came
  FROM aircraft_flights),
c AS (
  SELECT b.ORIGIN AS airport, b.went IS NULL AS cancelled, a.came IS NULL OR b.went - a.came < 1800000000 AS missed
  FROM f AS a JOIN f AS b ON a.DEST = b.ORIGIN AND a.FLIGHT_ID <> b.FLIGHT_ID AND b.DEST <> a.ORIGIN
   AND b.SCHED_DEP_UTC BETWEEN a.SCHED_ARR_UTC + INTERVAL 45 MINUTE AND a.SCHED_ARR_UTC + INTERVAL 240 MINUTE
  WHERE a.TAIL_NUM IS NULL OR b.TAIL_NUM IS NULL OR a.TAIL_NUM <> b.TAIL_NUM)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE NOT cancelled AND NOT missed) AS made,
       count(*) FILTER (WHERE NOT cancelled AND missed) AS missed, count(*) FILTER (WHERE cancelled) AS cancelled
FROM c GROUP BY airport
"""


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and pair of airports, the earliest arrival by timetable with changes of 45 minutes or more."""
    return traffic.earliest_arrivals(read_table(spark, tables_dir, "aircraft_flights"))


EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE t AS (
  SELECT FL_DATE, ORIGIN AS src, DEST AS dst, SCHED_ARR_UTC AS arrival, 1 AS flights FROM aircraft_flights
  UNION
  SELECT t.FL_DATE, t.src, f.DEST, f.SCHED_ARR_UTC, t.flights + 1
  FROM t JOIN aircraft_flights AS f ON f.FL_DATE = t.FL_DATE AND f.ORIGIN = t.dst AND f.SCHED_DEP_UTC >= t.arrival + INTERVAL 45 MINUTE)
SELECT FL_DATE, src, dst, min(arrival) AS arrival, arg_min(flights, (arrival, flights)) AS flights
FROM t WHERE src <> dst GROUP BY FL_DATE, src, dst
"""


def delay_dashboard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delays of current flights by month, carrier and origin with all subtotals, written for a dashboard."""
    current = versions.latest_versions(read_flights(spark, tables_dir))
    return kept_output(punctuality.delay_dashboard(current), "delay_dashboard_table", tables_dir, "dashboard")


CURRENT_FLIGHTS_SQL = """
SELECT DISTINCT ON (FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN) * FROM ontime
ORDER BY FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, loaded_at DESC
"""

DELAY_DASHBOARD_TABLE_SQL = f"""
SELECT YEAR, MONTH, OP_UNIQUE_CARRIER, ORIGIN, count(*) AS flights, count(DISTINCT (o, DEST)) AS routes, count(delay) AS delayed,
       avg(delay) AS mean_delay, quantile_cont(delay, 0.5) AS median_delay
FROM (SELECT *, ORIGIN AS o, CASE WHEN DEP_DELAY_NEW > 0 AND NOT isnan(DEP_DELAY_NEW) THEN DEP_DELAY_NEW END AS delay
      FROM ({CURRENT_FLIGHTS_SQL}))
GROUP BY GROUPING SETS ((YEAR, MONTH, OP_UNIQUE_CARRIER, ORIGIN), (YEAR, MONTH, OP_UNIQUE_CARRIER), (YEAR, MONTH, ORIGIN),
                        (YEAR, MONTH), (OP_UNIQUE_CARRIER, ORIGIN), (OP_UNIQUE_CARRIER), (ORIGIN), ())
"""


def restated_monthly_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's punctuality as it stood after every delivery with flights of that month."""
    return punctuality.restated_punctuality(read_flights(spark, tables_dir))


RESTATED_MONTHLY_PUNCTUALITY_SQL = """
WITH v AS (
  SELECT DISTINCT date_trunc('month', FL_DATE)::DATE AS month, FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, loaded_at,
         CASE WHEN NOT isnan(ARR_DELAY) THEN ARR_DELAY END AS delay FROM ontime),
d AS (SELECT DISTINCT month, loaded_at AS as_of FROM v),
k AS (
  SELECT d.month, as_of, count(*) AS versions, max(loaded_at) AS last_load, arg_max((delay,), loaded_at)[1] AS delay
  FROM d JOIN v ON v.month = d.month AND v.loaded_at <= as_of GROUP BY d.month, as_of, FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN)
SELECT month, as_of AS loaded_at, count(*) AS flights, count(delay) AS arrived, count(*) FILTER (WHERE delay >= 15) AS late,
       CASE WHEN count(delay) > 0 THEN count(*) FILTER (WHERE delay >= 15) / count(delay) END AS late_share,
       count(*) FILTER (WHERE last_load = as_of AND versions > 1) AS revised
FROM k GROUP BY month, as_of
"""


def recommended_services(spark: SparkSession, tables_dir: str, min_flights: int = 1) -> DataFrame:
    """Airlines and airports for each journey and part of the day, ranked by arrival delay."""
    return punctuality.recommended_services(versions.latest_versions(read_flights(spark, tables_dir)), min_flights)


RECOMMENDED_SERVICES_SQL = f"""
WITH s AS (
  SELECT ORIGIN_CITY_MARKET_ID, DEST_CITY_MARKET_ID,
         ((((DEP_TIME // 100 * 60 + DEP_TIME % 100 - DEP_DELAY) % 1440 + 1440) % 1440)::INTEGER // 360)::INTEGER AS part_of_day,
         OP_UNIQUE_CARRIER, ORIGIN, DEST, count(*) AS flights, avg(greatest(ARR_DELAY, 0)) AS mean_delay
  FROM ({CURRENT_FLIGHTS_SQL})
  WHERE NOT isnan(DEP_DELAY) AND NOT isnan(ARR_DELAY) AND DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60
  GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY ORIGIN_CITY_MARKET_ID, DEST_CITY_MARKET_ID, part_of_day
                              ORDER BY mean_delay, flights DESC, OP_UNIQUE_CARRIER, ORIGIN, DEST))::INTEGER AS rank
FROM s
"""


def preflight_delay_features(spark: SparkSession, tables_dir: str, minutes_ahead: int = 120) -> DataFrame:
    """The training table for departure delays, with what is known two hours ahead, written for the fitting step."""
    features = preflight.preflight_features(read_table(spark, tables_dir, "aircraft_flights"), minutes_ahead)
    return kept_output(features, "preflight_delay_features", tables_dir, "features")


PREFLIGHT_DELAY_FEATURES_SQL = """
WITH f AS (
  SELECT DISTINCT ON (FLIGHT_ID) * REPLACE (CASE WHEN NOT isnan(DEP_DELAY) THEN DEP_DELAY END AS DEP_DELAY, CASE WHEN NOT isnan(ARR_DELAY) THEN ARR_DELAY END AS ARR_DELAY)
  FROM aircraft_flights),
e AS (
  SELECT *, epoch_us(SCHED_DEP_UTC) - 7200000000 AS cutoff, epoch_us(SCHED_DEP_UTC) + DEP_DELAY * 60000000 AS went,
         epoch_us(SCHED_ARR_UTC) + ARR_DELAY * 60000000 AS came FROM f),
a AS (
  SELECT x.FLIGHT_ID, arg_max(y.ARR_DELAY, (y.came, y.FLIGHT_ID)) AS aircraft_delay
  FROM e AS x JOIN e AS y ON x.TAIL_NUM = y.TAIL_NUM AND x.FLIGHT_ID <> y.FLIGHT_ID AND y.came <= x.cutoff AND y.came > x.cutoff - 86400000000 GROUP BY 1),
o AS (
  SELECT x.FLIGHT_ID, count(*) AS origin_departures, avg(y.DEP_DELAY) AS origin_delay
  FROM e AS x JOIN e AS y ON x.ORIGIN = y.ORIGIN AND x.FLIGHT_ID <> y.FLIGHT_ID AND y.went <= x.cutoff AND y.went > x.cutoff - 86400000000 GROUP BY 1),
c AS (
  SELECT x.FLIGHT_ID, avg(y.DEP_DELAY) AS carrier_delay
  FROM e AS x JOIN e AS y ON x.OP_UNIQUE_CARRIER = y.OP_UNIQUE_CARRIER AND x.FLIGHT_ID <> y.FLIGHT_ID AND y.went <= x.cutoff AND y.went > x.cutoff - 86400000000 GROUP BY 1)
SELECT FLIGHT_ID, SCHED_DEP_UTC, DEP_DELAY, aircraft_delay, coalesce(origin_departures, 0) AS origin_departures, origin_delay, c.carrier_delay
FROM e LEFT JOIN a USING (FLIGHT_ID) LEFT JOIN o USING (FLIGHT_ID) LEFT JOIN c USING (FLIGHT_ID)
"""


def airport_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, the connections that break or need more flights if it closes."""
    return graph.closure_impact(edges(spark, tables_dir))
