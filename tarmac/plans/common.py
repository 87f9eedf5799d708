"""Inputs shared by the plans: cleaned flights, trips and edges of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import clean_flights, trip_table
from tarmac.operators.routes import flight_edges
from tarmac.session import latest_run, run_dir
from tarmac.sources.storage import mark, table_version
from tarmac.sources.tables import read_flights, table_path

# SQL predicate of a cleaned flight, shared by the SQL statements the plans are checked against.
CLEAN_PREDICATE_SQL = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})"
    for c in ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]
)

CLEANED_SQL = f"SELECT * FROM ontime WHERE {CLEAN_PREDICATE_SQL}"

EDGES_SQL = f"""
SELECT DEP_DELAY_NEW AS delay, ORIGIN AS src, DEST AS dst,
       split_part(DEST_CITY_NAME, ',', 1) AS city_dst, DEST_STATE_ABR AS state_dst
FROM ontime WHERE {CLEAN_PREDICATE_SQL}
"""


TRIPS_SQL = f"""
SELECT DAY_OF_WEEK, FL_DATE, OP_UNIQUE_CARRIER, ORIGIN_AIRPORT_ID, ORIGIN AS src,
       ORIGIN_STATE_ABR AS state_src, DEST_AIRPORT_ID, DEST AS dst, DEST_STATE_ABR AS state_dst,
       ARR_DELAY, AIR_TIME, DISTANCE, CARRIER_DELAY, NAS_DELAY, WEATHER_DELAY, SECURITY_DELAY,
       LATE_AIRCRAFT_DELAY, DEP_DELAY_NEW AS delay,
       split_part(ORIGIN_CITY_NAME, ',', 1) AS city_src, split_part(DEST_CITY_NAME, ',', 1) AS city_dst,
       'USA' AS Country
FROM ontime WHERE {CLEAN_PREDICATE_SQL}
"""


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_flights(read_flights(spark, tables_dir))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_table(cleaned(spark, tables_dir))


def _edge_marker(spark: SparkSession, tables_dir: str) -> str:
    return f"from-{table_version(spark, table_path(tables_dir, 'ontime'))}"


def store_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the edges of all cleaned flights for later route and graph steps, and read them back.

    They are stored by origin, so a step that asks for some origins skips most
    files.  Ranges may end within a route, so a hub is spread over several tasks.
    """
    marker = _edge_marker(spark, tables_dir)  # flights that arrive from now on make the edges outdated
    out = run_dir(spark, "flight_edges", tables_dir)
    found = flight_edges(trips(spark, tables_dir))
    found.repartitionByRange("src", "dst", "delay").sortWithinPartitions("src", "dst").write.parquet(f"{out}/edges")
    mark(spark, f"{out}/{marker}")
    return spark.read.schema(found.schema).parquet(f"{out}/edges")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of all cleaned flights: the stored ones, or new ones if the flights have changed since."""
    found = flight_edges(trips(spark, tables_dir))
    stored = latest_run(spark, "flight_edges", tables_dir, _edge_marker(spark, tables_dir))
    return spark.read.schema(found.schema).parquet(f"{stored}/edges") if stored else found
