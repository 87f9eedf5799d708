"""Incremental, restartable loads of extract files and archives into typed tables.

A load run parses only the input files not yet committed, appends its outputs
(typed rows partitioned by ``YEAR`` and ``MONTH``, quarantined lines, per-file
audit) tagged with the run's ``load_id``, and commits last by appending the
run's file names to a manifest table.  Readers keep only rows whose
``(file, load_id)`` is in the manifest, so a run stopped before its commit
leaves nothing visible and the rerun loads those files again under a new id:
no file is loaded twice and none is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights, cleaning_counts
from tarmac.operators.profile import describe_columns
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.schema import REPORT_NAMES, REPORT_SCHEMA
from tarmac.sources import archives as zips
from tarmac.sources.extract_text import load_audit, loaded_rows, parse_lines, rejected_lines
from tarmac.sources.partition_log import PartitionLog
from tarmac.sources.storage import has_table

MANIFEST = "_committed"
CLEANED_LOADS = "_cleaned_loads"


def _read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``; with ``schema``, its columns have these types whatever its folder names look like."""
    if not has_table(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _staged(df: DataFrame, table_dir: str, load_id: str, name: str) -> DataFrame:
    """Write rows that several outputs derive from once, and read them back.

    They stay under ``staged``, where an operator may remove them after the load.
    """
    path = f"{table_dir}/staged/{load_id}-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed(spark: SparkSession, table_dir: str, name: str, file_col: str, columns: list[str],
              schema: StructType | None = None) -> DataFrame:
    """Rows of output ``name`` that belong to committed load runs, as ``columns``.

    A partitioned output to which no run has written a row has no files yet;
    it reads as an empty table of ``schema``.
    """
    manifest = _read_or_none(spark, f"{table_dir}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"no committed load under {table_dir}")
    stored = StructType([*schema.fields, StructField("load_id", StringType())]) if schema else None
    df = _read_or_none(spark, f"{table_dir}/{name}", stored)
    if df is None:
        if schema is None:
            raise FileNotFoundError(f"no {name} under {table_dir}")
        return spark.createDataFrame([], stored).select(*columns)
    keys = manifest.select(F.col("file").alias(file_col), "load_id")
    return df.join(keys, [file_col, "load_id"], "left_semi").select(*columns)


def _pending(spark: SparkSession, inputs: DataFrame, table_dir: str, file_col: str) -> DataFrame:
    manifest = _read_or_none(spark, f"{table_dir}/{MANIFEST}")
    if manifest is None:
        return inputs
    return inputs.join(manifest.select(F.col("file").alias(file_col)), file_col, "left_anti")


def _commit(files: DataFrame, table_dir: str, file_col: str, load_id: str) -> None:
    (
        files.select(F.col(file_col).alias("file"))
        .distinct()
        .select("file", F.lit(load_id).alias("load_id"), F.current_timestamp().alias("committed_at"))
        .write.mode("append")
        .parquet(f"{table_dir}/{MANIFEST}")
    )


FLIGHT_OUTPUT = REPORT_NAMES + ["source_file", "line_no"]
FLIGHT_OUTPUT_SCHEMA = StructType(
    REPORT_SCHEMA.fields + [StructField("source_file", StringType()), StructField("line_no", LongType())]
)
QUARANTINE_OUTPUT = ["file_name", "line_no", "line"]
AUDIT_OUTPUT = ["file_name", "received_at", "lines", "header_lines", "empty_lines", "loaded", "rejected"]


def load_extract_files(spark: SparkSession, lines: DataFrame, table_dir: str, load_id: str | None = None) -> str:
    """Load the uncommitted files of ``lines`` (``file_name, line_no, line, received_at``).

    Writes ``flights`` (partitioned by YEAR and MONTH, rebalanced so each month
    gets right-sized files), ``quarantine`` and ``audit`` under ``table_dir`` and
    then commits the files.  With nothing pending it writes nothing.  Returns
    the run id.
    """
    load_id = load_id or uuid.uuid4().hex
    pending = _pending(spark, lines, table_dir, "file_name")
    if pending.isEmpty():
        return load_id
    parsed = _staged(parse_lines(pending), table_dir, load_id, "lines")
    tag = F.lit(load_id).alias("load_id")
    (
        loaded_rows(parsed).select("*", tag)
        .hint("rebalance", "YEAR", "MONTH")
        .write.mode("append").partitionBy("YEAR", "MONTH").parquet(f"{table_dir}/flights")
    )
    rejected_lines(parsed).select("*", tag).write.mode("append").parquet(f"{table_dir}/quarantine")
    files = load_audit(parsed)
    files.select("*", tag).write.mode("append").parquet(f"{table_dir}/audit")
    _commit(files, table_dir, "file_name", load_id)
    return load_id


def loaded_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    return committed(spark, table_dir, "flights", "source_file", FLIGHT_OUTPUT, FLIGHT_OUTPUT_SCHEMA)


def quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return committed(spark, table_dir, "quarantine", "file_name", QUARANTINE_OUTPUT)


def audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return committed(spark, table_dir, "audit", "file_name", AUDIT_OUTPUT)


def load_and_clean(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Load extract files, keep flights with all five causes recorded, write the cleaned table and its profile.

    Side outputs under ``table_dir``: ``cleaned`` (partitioned by YEAR and
    MONTH, replaced through a commit log), and per run under ``reports/<run>``
    the rows before and after cleaning (``clean_counts``) and the profile of
    the cleaned rows (``profile``, as ``describe_columns``).  Only months with
    rows of loads that are not cleaned yet are cleaned again.  A load counts as
    cleaned once its months are committed, so a run that follows a stopped one
    takes up what that one left.
    """
    load_extract_files(spark, lines, table_dir)
    flights = loaded_flights(spark, table_dir)
    log = PartitionLog(spark, f"{table_dir}/cleaned", ["YEAR", "MONTH"])
    done = _read_or_none(spark, f"{table_dir}/{CLEANED_LOADS}")
    loads = spark.read.parquet(f"{table_dir}/{MANIFEST}").select("load_id").distinct()
    new = (loads.join(done, "load_id", "left_anti") if done is not None else loads).collect()  # one row per load run
    run = f"r{uuid.uuid4().hex}"
    if new:
        names = [r["load_id"] for r in new]
        stored = committed(spark, table_dir, "flights", "source_file", ["YEAR", "MONTH", "load_id"], FLIGHT_OUTPUT_SCHEMA)
        months = stored.where(F.col("load_id").isin(names)).select("YEAR", "MONTH").distinct()
        months = _staged(months, table_dir, run, "months")
        wanted = months.toDF("_year", "_month")
        same = F.col("YEAR").eqNullSafe(F.col("_year")) & F.col("MONTH").eqNullSafe(F.col("_month"))
        log.write(clean_flights(flights.join(wanted, same, "left_semi")), run)
        log.commit(run, log.next_seq(), months)
        spark.createDataFrame(new, "load_id string").write.mode("append").parquet(f"{table_dir}/{CLEANED_LOADS}")
    current = log.read(schema=FLIGHT_OUTPUT_SCHEMA)
    cleaned = spark.createDataFrame([], FLIGHT_OUTPUT_SCHEMA) if current is None else current.select(*FLIGHT_OUTPUT)
    cleaning_counts(flights).write.parquet(f"{table_dir}/reports/{run}/clean_counts")
    describe_columns(cleaned).write.parquet(f"{table_dir}/reports/{run}/profile")
    return cleaned


ARCHIVE_FLIGHT_OUTPUT = REPORT_NAMES + ["archive_name", "member", "line_no"]
ARCHIVE_FLIGHT_OUTPUT_SCHEMA = StructType(
    REPORT_SCHEMA.fields
    + [StructField("archive_name", StringType()), StructField("member", StringType()),
       StructField("line_no", LongType())]
)
ARCHIVE_QUARANTINE_OUTPUT = ["archive_name", "member", "line_no", "line"]
ARCHIVE_AUDIT_OUTPUT = ["archive_name", "opened", "member", "loaded", "rejected"]


def load_archives(spark: SparkSession, archives: DataFrame, table_dir: str, load_id: str | None = None) -> str:
    """Load the uncommitted archives: typed rows, quarantine, unopened archives and audit."""
    load_id = load_id or uuid.uuid4().hex
    pending = _pending(spark, archives.select("archive_name", "content", "received_at"), table_dir, "archive_name")
    if pending.select("archive_name").isEmpty():
        return load_id
    unpacked = _staged(zips.unpack_archives(pending), table_dir, load_id, "unpacked")
    status, parsed = zips.parse_archives(unpacked)
    parsed = _staged(parsed.drop("received_at"), table_dir, load_id, "lines")
    tag = F.lit(load_id).alias("load_id")
    (
        parsed.where(F.col("kind") == "loaded")
        .select(*REPORT_NAMES, "archive_name", "member", F.col("line_no").cast("bigint"), tag)
        .hint("rebalance", "YEAR", "MONTH")
        .write.mode("append").partitionBy("YEAR", "MONTH").parquet(f"{table_dir}/flights")
    )
    (
        parsed.where(F.col("kind") == "rejected")
        .select("archive_name", "member", "line_no", "line", tag)
        .write.mode("append").parquet(f"{table_dir}/quarantine")
    )
    counts = parsed.groupBy("archive_name").agg(
        F.count_if(F.col("kind") == "loaded").cast("bigint").alias("loaded"),
        F.count_if(F.col("kind") == "rejected").cast("bigint").alias("rejected"),
    )
    (
        status.join(counts, "archive_name", "left")
        .select(
            "archive_name",
            "opened",
            "member",
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            tag,
        )
        .write.mode("append").parquet(f"{table_dir}/audit")
    )
    _commit(status, table_dir, "archive_name", load_id)
    return load_id


def archive_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    return committed(spark, table_dir, "flights", "archive_name", ARCHIVE_FLIGHT_OUTPUT, ARCHIVE_FLIGHT_OUTPUT_SCHEMA)


def archive_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return committed(spark, table_dir, "quarantine", "archive_name", ARCHIVE_QUARANTINE_OUTPUT)


def archive_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return committed(spark, table_dir, "audit", "archive_name", ARCHIVE_AUDIT_OUTPUT)


def unopened_archives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of archives that could not be opened as zip files."""
    return archive_audit(spark, table_dir).where(~F.col("opened")).select("archive_name")
