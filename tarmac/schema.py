"""Declared schemas of the on-time report and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 35 report columns of the monthly on-time extract, in the provider's order,
# with the Spark type each one is loaded as.
REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("YEAR", T.IntegerType()),
    ("MONTH", T.IntegerType()),
    ("DAY_OF_MONTH", T.IntegerType()),
    ("DAY_OF_WEEK", T.IntegerType()),
    ("FL_DATE", T.DateType()),
    ("OP_UNIQUE_CARRIER", T.StringType()),
    ("OP_CARRIER_AIRLINE_ID", T.IntegerType()),
    ("OP_CARRIER_FL_NUM", T.IntegerType()),
    ("ORIGIN_AIRPORT_ID", T.IntegerType()),
    ("ORIGIN_AIRPORT_SEQ_ID", T.IntegerType()),
    ("ORIGIN_CITY_MARKET_ID", T.IntegerType()),
    ("ORIGIN", T.StringType()),
    ("ORIGIN_CITY_NAME", T.StringType()),
    ("ORIGIN_STATE_ABR", T.StringType()),
    ("DEST_AIRPORT_ID", T.IntegerType()),
    ("DEST_AIRPORT_SEQ_ID", T.IntegerType()),
    ("DEST_CITY_MARKET_ID", T.IntegerType()),
    ("DEST", T.StringType()),
    ("DEST_CITY_NAME", T.StringType()),
    ("DEST_STATE_ABR", T.StringType()),
    ("DEP_TIME", T.IntegerType()),
    ("DEP_DELAY", T.DoubleType()),
    ("DEP_DELAY_NEW", T.DoubleType()),
    ("DEP_DEL15", T.DoubleType()),
    ("ARR_TIME", T.IntegerType()),
    ("ARR_DELAY", T.DoubleType()),
    ("ARR_DEL15", T.DoubleType()),
    ("AIR_TIME", T.DoubleType()),
    ("FLIGHTS", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
]

REPORT_NAMES: list[str] = [name for name, _ in REPORT_COLUMNS]

REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_COLUMNS])

# Loaded flight table: the report columns plus where and when each row was loaded.
LOAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
FLIGHT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in REPORT_COLUMNS + LOAD_COLUMNS]
)
FLIGHT_NAMES: list[str] = [f.name for f in FLIGHT_SCHEMA.fields]

# The five minutes-of-delay-by-cause columns; a flight is "complete" when all are recorded.
CAUSE_COLUMNS: list[str] = [
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]

# A flight as delivered by the carrier; later deliveries of the same key revise it.
FLIGHT_KEY: list[str] = ["FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN"]

LABEL = "DEP_DELAY_NEW"
CARRIER = "OP_UNIQUE_CARRIER"

# Columns of the delay-model table, in order: label, carrier and numeric predictors.
MODEL_COLUMNS: list[str] = [
    "DAY_OF_MONTH",
    "DAY_OF_WEEK",
    "OP_UNIQUE_CARRIER",
    "DEP_DELAY_NEW",
    "AIR_TIME",
    "DISTANCE",
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]
MODEL_NUMERIC_COLUMNS: list[str] = [c for c in MODEL_COLUMNS if c != CARRIER]

# Columns of the trip table the route and graph analyses use, in order.
TRIP_COLUMNS: list[str] = [
    "DAY_OF_WEEK",
    "FL_DATE",
    "OP_UNIQUE_CARRIER",
    "ORIGIN_AIRPORT_ID",
    "src",
    "state_src",
    "DEST_AIRPORT_ID",
    "dst",
    "state_dst",
    "ARR_DELAY",
    "AIR_TIME",
    "DISTANCE",
    "CARRIER_DELAY",
    "NAS_DELAY",
    "WEATHER_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
    "delay",
    "city_src",
    "city_dst",
    "Country",
]

EDGE_COLUMNS: list[str] = ["delay", "src", "dst", "city_dst", "state_dst"]
