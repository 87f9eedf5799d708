"""Reading extract CSV files from storage as numbered lines.

The line parser works on ``(file_name, line_no, line, received_at)`` rows.  A
large file is read by many tasks, each of which sees one block of it and
cannot know how many lines stand before it.  So the lines of every block are
counted first, which gives each block the number of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of extract CSV files: ``file_name`` (base name), ``line_no`` from 1, ``line``, ``received_at``.

    ``received_at`` is the file's modification time.  Lines end at line feeds
    only; a final one does not start another line, so an empty file has no lines.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_place"),  # ascends by one within a block
    )
    blocks = lines.groupBy(F.col("_path").alias("_of"), F.col("_block").alias("_from")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_lines")
    )
    earlier = Window.partitionBy("_of").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of the files, which is thousands of times fewer than lines.
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = lines.join(blocks, (F.col("_path") == F.col("_of")) & (F.col("_block") == F.col("_from")))
    line_no = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line", "received_at")
