"""Loading raw extract files and archives: typed rows, quarantine and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.common import CLEAN_PREDICATE_SQL
from tarmac.schema import REPORT_NAMES
from tarmac.session import job_dir
from tarmac.sources import loads
from tarmac.sources.extract_text import parsed_lines_sql
from tarmac.sources.tables import read_table


def _extract_load(spark: SparkSession, tables_dir: str) -> str:
    table = job_dir(spark, "extract_load", tables_dir)
    loads.load_extract_files(spark, read_table(spark, tables_dir, "extract_lines"), table)
    return table


def ingest_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows of every well-formed extract line (loads any uncommitted file first)."""
    return loads.loaded_flights(spark, _extract_load(spark, tables_dir))


def malformed_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the extract load."""
    return loads.quarantine(spark, _extract_load(spark, tables_dir))


def extract_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines read, header, empty, loaded and rejected."""
    return loads.audit(spark, _extract_load(spark, tables_dir))


def ingest_and_clean_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load job: load extract files, keep complete flights, write the cleaned table and its profile."""
    table = job_dir(spark, "extract_load_and_clean", tables_dir)
    return loads.load_and_clean(spark, read_table(spark, tables_dir, "extract_lines"), table)


def _archive_load(spark: SparkSession, tables_dir: str) -> str:
    table = job_dir(spark, "archive_load", tables_dir)
    loads.load_archives(spark, read_table(spark, tables_dir, "extract_archives"), table)
    return table


def ingest_extract_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows of the first CSV member of every archive that opens."""
    return loads.archive_flights(spark, _archive_load(spark, tables_dir))


def archive_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: whether it opened, the member read, and lines loaded and rejected."""
    return loads.archive_audit(spark, _archive_load(spark, tables_dir))


PARSED_LINES_SQL = parsed_lines_sql("extract_lines")
_REPORT = ", ".join(REPORT_NAMES)

INGEST_EXTRACT_FILES_SQL = f"""
SELECT {_REPORT}, file_name AS source_file, line_no FROM ({PARSED_LINES_SQL}) WHERE kind = 'loaded'
"""

MALFORMED_EXTRACT_LINES_SQL = f"SELECT file_name, line_no, line FROM ({PARSED_LINES_SQL}) WHERE kind = 'rejected'"

EXTRACT_LOAD_AUDIT_SQL = f"""
SELECT file_name, max(received_at) AS received_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE kind = 'header')::BIGINT AS header_lines,
       count(*) FILTER (WHERE kind = 'empty')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE kind = 'loaded')::BIGINT AS loaded,
       count(*) FILTER (WHERE kind = 'rejected')::BIGINT AS rejected
FROM ({PARSED_LINES_SQL}) GROUP BY file_name
"""

INGEST_AND_CLEAN_EXTRACT_SQL = f"SELECT * FROM ({INGEST_EXTRACT_FILES_SQL}) WHERE {CLEAN_PREDICATE_SQL}"
