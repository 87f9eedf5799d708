"""Flight versions: a later delivery re-issues a flight with corrected values.

A flight is identified by ``FL_DATE``, carrier, flight number and origin; a
version is a distinct ``loaded_at``.  These operators keep the current version,
audit revisions and merge new deliveries into a current table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_KEY
from tarmac.sources.partition_log import PartitionLog


def latest_versions(flights: DataFrame, key: list[str] = FLIGHT_KEY, version: str = "loaded_at") -> DataFrame:
    """One row per flight: the row with the greatest ``loaded_at``.

    Rows of one flight with equal ``loaded_at`` are identical, so any of them is
    returned.  Planned as ``row_number() = 1`` over a window per flight: Spark
    adds a partial ``WindowGroupLimit`` before the shuffle, so each task keeps
    only its latest row per flight and a flight repeated millions of times
    sends one row per task across the network, never a hot partition.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return flights.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def revision_audit(flights: DataFrame, key: list[str] = FLIGHT_KEY) -> DataFrame:
    """Flights delivered in at least two versions, with first/last arrival and the ARR_DELAY change.

    Few flights are ever revised.  The rows are brought together by flight once
    and sorted, which can spill, and flights with one version are dropped there,
    so that only revised flights take up memory in the two aggregates that follow.
    """
    flight = Window.partitionBy(*key)
    delivered = flights.select(*key, "loaded_at", "ARR_DELAY").repartition(*key)
    revised = delivered.withColumn("_first", F.min("loaded_at").over(flight)).withColumn("_last", F.max("loaded_at").over(flight)).where("_first < _last")
    per_version = revised.groupBy(*key, "loaded_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("ARR_DELAY").alias("arr_delay"),
    )
    per_flight = per_version.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.max_by("arr_delay", "loaded_at") - F.min_by("arr_delay", "loaded_at")).alias("arr_delay_change"),
    )
    return per_flight.where(F.col("versions") >= 2).select(
        *key,
        F.col("versions").cast("bigint"),
        F.col("rows").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
        "arr_delay_change",
    )


MERGE_PARTITION = "flight_month"


def with_flight_month(flights: DataFrame) -> DataFrame:
    """``flights`` with ``flight_month``, the year and month of ``FL_DATE`` as yyyymm."""
    return flights.withColumn(MERGE_PARTITION, F.year("FL_DATE") * 100 + F.month("FL_DATE"))


def merge_latest(spark: SparkSession, batch: DataFrame, table_dir: str, key: list[str] = FLIGHT_KEY) -> DataFrame:
    """Merge a delivery into the current table at ``table_dir``, in place by flight key.

    The table is partitioned by the month of ``FL_DATE``, which ``key`` holds, so
    all versions of a flight share a month.  Only the months the batch touches
    are read and replaced: their current rows and the batch are combined and the
    latest version of each flight is kept.  The merged months are written as a
    new run and then committed (see ``PartitionLog``), so a merge stopped at any
    point leaves the previous table intact and a rerun completes it.  A newer
    version replaces an older one, never the reverse; applying the same batch
    again gives the same table.
    """
    log = PartitionLog(spark, table_dir, [MERGE_PARTITION])
    incoming = with_flight_month(batch)
    existing = log.read(incoming)
    combined = incoming if existing is None else existing.select(*incoming.columns).unionByName(incoming)
    # The month is a function of the key, so adding it keeps the groups the flights.  Ranges of
    # months and flights serve both the choice of versions and the files of each month.
    arranged = [MERGE_PARTITION, *key]
    merged = latest_versions(combined.repartitionByRange(*arranged), arranged)
    run = f"r{uuid.uuid4().hex}"
    seq = log.next_seq()
    written = log.write(merged, run, arranged=True)
    log.commit(run, seq, written)
    current = log.read()
    return (written if current is None else current).select(*batch.columns)


def read_current(spark: SparkSession, table_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current-version table written by ``merge_latest``."""
    df = PartitionLog(spark, table_dir, [MERGE_PARTITION]).read()
    if df is None:
        raise FileNotFoundError(f"no current table under {table_dir}")
    return df.select(*(columns or [c for c in df.columns if c != MERGE_PARTITION]))


def latest_deliveries(candidates: DataFrame, key: list[str] = FLIGHT_KEY) -> DataFrame:
    """One row per flight out of several kinds of delivery: the one delivered last.

    Ties go to the greatest ``source``, ``source_file`` and ``line_no``.  Rows
    with a null in ``key`` belong to no flight and are left out.  Flights are
    dealt to tasks by ranges of ``key``, before any sorting, so a task holds
    flights of neighbouring days.
    """
    order = [F.desc_nulls_last(c) for c in ("delivered_at", "source", "source_file", "line_no")]
    numbered = candidates.dropna(subset=key).repartitionByRange(*key).withColumn("_v", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return numbered.where("_v = 1").drop("_v")
