"""Streaming aggregates over the current version of each flight.

Deliveries re-issue flights with corrected values, months after the flight.
The stream keeps a *current-version table* (the latest ``loaded_at`` of every
flight) partitioned by ``YEAR`` and ``MONTH`` of the flight date, and beside it
aggregates partitioned the same way.  Each micro-batch:

1. reads the current rows of the months the batch touches, and no other month,
   unions them with the batch and keeps the latest version per flight;
2. writes those months, their daily-origin aggregates and their per-carrier
   partial sums as a new run named after the batch id;
3. commits the run for the touched months (see ``PartitionLog``).

Everything runs as Spark SQL in the JVM, and a batch's work is proportional to
the months it touches, not to the whole history.  A newer version replaces an
older one, never the reverse; exact repeats change nothing.  Nothing is
overwritten in place: a batch stopped before its commit is invisible and is
executed again from its checkpointed offsets, and a batch already committed is
skipped, so reprocessing never loses or double counts a flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import causes_recorded
from tarmac.operators.versions import latest_versions
from tarmac.schema import CAUSE_COLUMNS, FLIGHT_KEY
from tarmac.sources.partition_log import PartitionLog

PARTITIONS = ["YEAR", "MONTH"]

# What the aggregates read of a delivery.  The current-version table keeps the columns it is
# given; a stream that serves only the aggregates needs no others.
AGGREGATE_COLUMNS = [*PARTITIONS, *FLIGHT_KEY, "loaded_at", "DEP_DELAY", "DEP_DELAY_NEW", "DEP_DEL15", *CAUSE_COLUMNS]


def daily_aggregates(current: DataFrame) -> DataFrame:
    """Per day and origin: current flights, departed, delayed (DEP_DEL15 = 1) and total delay."""
    return current.groupBy(*PARTITIONS, "FL_DATE", "ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("DEP_DELAY").alias("departed"),
        F.count_if(F.col("DEP_DEL15") == 1).cast("bigint").alias("delayed"),
        F.coalesce(F.sum("DEP_DELAY_NEW"), F.lit(0.0)).alias("total_delay"),
    )


def carrier_partials(current: DataFrame) -> DataFrame:
    """Per month and carrier, over current versions kept by cleaning: delay sum, values and flights."""
    kept = current.where(causes_recorded())
    return kept.groupBy(*PARTITIONS, "OP_UNIQUE_CARRIER").agg(
        F.sum("DEP_DELAY_NEW").alias("total_delay"),
        F.count(F.lit(1)).alias("flights"),
    )


def _logs(spark: SparkSession, out_dir: str) -> dict[str, PartitionLog]:
    commits = f"{out_dir}/_commits"
    return {name: PartitionLog(spark, f"{out_dir}/{name}", PARTITIONS, commits) for name in TABLES}


TABLES = ["current", "daily", "carrier"]


def apply_batch(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Merge one delivery batch into the current table and refresh the touched months' aggregates."""
    logs = _logs(spark, out_dir)
    if logs["current"].is_committed(batch_id):
        return
    run = f"b{batch_id:012d}"
    existing = logs["current"].read(batch)
    combined = batch if existing is None else existing.select(*batch.columns).unionByName(batch)
    # The day leads the key, so ranges of flights also give each task the files of few months.
    merged = logs["current"].write(latest_versions(combined.repartitionByRange(*FLIGHT_KEY)), run, arranged=True)
    logs["daily"].write(daily_aggregates(merged), run)
    logs["carrier"].write(carrier_partials(merged), run)
    logs["current"].commit(run, batch_id, merged.select(*PARTITIONS))


def run_current_version_stream(
    spark: SparkSession,
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the current-version table and its aggregates under ``out_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, out_dir, batch_id)

    writer = deliveries.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Schemas of the stored tables, for reading a table no batch has written rows to yet.
_EMPTY = {
    "daily": "YEAR int, MONTH int, FL_DATE date, ORIGIN string, flights bigint, departed bigint, "
    "delayed bigint, total_delay double",
    "carrier": "YEAR int, MONTH int, OP_UNIQUE_CARRIER string, total_delay double, flights bigint",
}


def _read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    df = _logs(spark, out_dir)[name].read()
    if df is None:
        if name in _EMPTY:
            return spark.createDataFrame([], _EMPTY[name])
        raise FileNotFoundError(f"no committed batch under {out_dir}")
    return df


def current_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current version of every flight delivered so far."""
    return _read(spark, out_dir, "current")


def daily_origin_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (FL_DATE, ORIGIN): flights, departed, delayed and total delay over current versions."""
    return _read(spark, out_dir, "daily").select(
        "FL_DATE",
        "ORIGIN",
        F.col("flights").cast("bigint"),
        F.col("departed").cast("bigint"),
        F.col("delayed").cast("bigint"),
        "total_delay",
    )


def carrier_delay_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per carrier: total delay and flights over current versions kept by cleaning."""
    partials = _read(spark, out_dir, "carrier")
    return partials.groupBy("OP_UNIQUE_CARRIER").agg(
        F.sum("total_delay").alias("total_delay"),
        F.sum("flights").cast("bigint").alias("flights"),
    )
