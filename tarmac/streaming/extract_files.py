"""Loading extract files continuously as they land, with checkpointed progress.

Each landed Parquet file holds whole extract files (all lines of a
``file_name``).  A micro-batch takes up to ``max_files_per_trigger`` landed
files, parses them with the batch line parser and writes typed rows
(partitioned by ``YEAR``, ``MONTH`` and the batch id) and quarantined lines
with dynamic partition overwrite: a batch that is executed again after a
failure replaces exactly its own partitions.  The checkpoint records which
files each batch took, so a restarted stream resumes after the last committed
batch and no line is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.schema import REPORT_COLUMNS, REPORT_NAMES
from tarmac.sources.extract_text import loaded_rows, parse_lines, rejected_lines
from tarmac.sources.storage import has_table

LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def run_extract_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            (
                loaded_rows(parsed).select("*", tag)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("YEAR", "MONTH", "batch_id").parquet(f"{table_dir}/flights")
            )
            (
                rejected_lines(parsed).select("*", tag)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(f"{table_dir}/quarantine")
            )
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if has_table(spark, path) else spark.createDataFrame([], schema)


def streamed_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed table the stream has written: 35 report columns, source file and line number."""
    schema = StructType(
        [StructField(n, t) for n, t in REPORT_COLUMNS]
        + [StructField("source_file", StringType()), StructField("line_no", LongType())]
    )
    return _read(spark, f"{table_dir}/flights", schema).select(*REPORT_NAMES, "source_file", "line_no")


def streamed_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = StructType(
        [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
    )
    return _read(spark, f"{table_dir}/quarantine", schema)
