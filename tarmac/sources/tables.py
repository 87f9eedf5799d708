"""Reading the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_NAMES, REPORT_NAMES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str, name: str = "ontime") -> DataFrame:
    """The loaded flight table: 35 report columns, ``source_file`` and ``loaded_at``."""
    return read_table(spark, tables_dir, name).select(*FLIGHT_NAMES)


def period_extract(flights: DataFrame, year: int = 2019, month: int = 1) -> DataFrame:
    """The 35 report columns of one year and month, as the provider's extract request gives them.

    Rows are chosen by ``YEAR`` and ``MONTH`` (not load time), so late-loaded
    rows of the month are included.  On a table partitioned by ``YEAR`` and
    ``MONTH`` the filter prunes partitions; on a flat table it is pushed into
    the Parquet scan.
    """
    return flights.where((F.col("YEAR") == year) & (F.col("MONTH") == month)).select(*REPORT_NAMES)
