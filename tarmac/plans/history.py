"""Queries across deliveries and days: one flight history, validation, rotations, connections, backtest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import backtest, graph, rotations, validation, versions
from tarmac.plans import ingest
from tarmac.plans.common import edges
from tarmac.schema import FLIGHT_KEY, LABEL, REPORT_NAMES
from tarmac.session import kept_output, run_dir
from tarmac.sources.tables import read_flights, read_table


def late_aircraft_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights made late by their aircraft's previous flight, chained through the day."""
    return rotations.late_aircraft_chains(read_table(spark, tables_dir, "aircraft_flights"))


LATE_AIRCRAFT_CHAINS_SQL = """
WITH RECURSIVE f AS (
  SELECT DISTINCT ON (FLIGHT_ID) * FROM aircraft_flights
  WHERE TAIL_NUM IS NOT NULL AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)),
b AS (
  SELECT FLIGHT_ID, FL_DATE, TAIL_NUM, ORIGIN, LATE_AIRCRAFT_DELAY, lag(FLIGHT_ID) OVER w AS previous_flight_id,
         lag(ARR_DELAY) OVER w AS inbound_delay, lag(DEST) OVER w AS inbound_dest
  FROM f WINDOW w AS (PARTITION BY TAIL_NUM, FL_DATE ORDER BY SCHED_DEP_UTC, FLIGHT_ID)),
l AS (
  SELECT * EXCLUDE (inbound_dest) FROM b
  WHERE LATE_AIRCRAFT_DELAY > 0 AND NOT isnan(LATE_AIRCRAFT_DELAY) AND inbound_dest = ORIGIN AND inbound_delay >= 15),
c AS (
  SELECT *, previous_flight_id AS first_flight_id, 1 AS position FROM l
  WHERE previous_flight_id NOT IN (SELECT FLIGHT_ID FROM l)
  UNION ALL
  SELECT l.*, c.first_flight_id, c.position + 1 FROM l JOIN c ON l.previous_flight_id = c.FLIGHT_ID)
SELECT * FROM c
"""


def fewest_flights_between_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest flights between each ordered pair of connected airports."""
    return graph.fewest_flights(edges(spark, tables_dir))


def flight_report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and failed per source file and rule; failing rows are written with the rules they break."""
    checked = validation.checked_flights(read_flights(spark, tables_dir), read_table(spark, tables_dir, "carriers"), read_table(spark, tables_dir, "airports"))
    kept_output(validation.failing_rows(checked), "flight_report_validation", tables_dir, "quarantine")
    return validation.rule_counts(checked)


def consolidated_flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per flight out of loaded reports, extract files and archives.

    Each run writes the table, partitioned by YEAR and MONTH, and the rows
    without a full flight key to a new folder, so a rerun never adds to an earlier one.
    """
    files = read_table(spark, tables_dir, "extract_lines").groupBy(F.col("file_name").alias("source_file")).agg(F.max("received_at").alias("delivered_at"))
    archives = read_table(spark, tables_dir, "extract_archives").select(F.col("archive_name").alias("source_file"), F.col("received_at").alias("delivered_at"))
    unzipped = ingest.ingest_extract_archives(spark, tables_dir).withColumnRenamed("archive_name", "source_file")
    deliveries = {
        "ontime": read_flights(spark, tables_dir).withColumn("line_no", F.lit(None).cast("long")).withColumnRenamed("loaded_at", "delivered_at"),
        "extract": ingest.ingest_extract_files(spark, tables_dir).join(files, "source_file"),
        "archive": unzipped.join(archives, "source_file"),
    }
    columns = [*REPORT_NAMES, "source", "source_file", "line_no", "delivered_at"]
    candidates = reduce(DataFrame.unionByName, [rows.withColumn("source", F.lit(source)).select(*columns) for source, rows in deliveries.items()])
    out = run_dir(spark, "consolidated_flight_history", tables_dir)
    candidates.where(" OR ".join(f"{c} IS NULL" for c in FLIGHT_KEY)).write.parquet(f"{out}/without_key")
    current = versions.latest_deliveries(candidates)
    current.write.partitionBy("YEAR", "MONTH").parquet(f"{out}/current")
    return spark.read.schema(current.schema).parquet(f"{out}/current").select(*columns)


def preflight_delay_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of each month's delay predictions from earlier months; the predictions are written."""
    current = versions.latest_versions(read_flights(spark, tables_dir)).where(f"{LABEL} IS NOT NULL AND NOT isnan({LABEL})")
    current = kept_output(current.select("YEAR", "MONTH", *FLIGHT_KEY, *backtest.NUMBERS, LABEL), "preflight_delay_backtest", tables_dir, "flights")
    predicted = backtest.predictions(current, backtest.monthly_models(current))
    return backtest.monthly_errors(kept_output(predicted, "preflight_delay_backtest", tables_dir, "predictions"))
