"""Questions to the storage that holds a table, asked through Spark's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a completed write has left data under ``path``.

    Only a missing folder, or one that holds nothing but Spark's own ``_`` files,
    counts as no table.  Any other trouble with the storage raises.
    """
    hadoop_path, files = _path(spark, path)
    if not files.exists(hadoop_path):
        return False
    return any(not status.getPath().getName().startswith(("_", ".")) for status in files.listStatus(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from any working directory if it names one."""
    hadoop_path, files = _path(spark, path)
    return files.makeQualified(hadoop_path).toString()


def table_version(spark: SparkSession, path: str) -> str:
    """A name for what is stored under ``path`` now; every write to it gives it another one.

    It is made of the time of the last change, the number of files and their
    size.  Object stores that keep no times for folders give a new name each time.
    """
    hadoop_path, files = _path(spark, path)
    summary = files.getContentSummary(hadoop_path)
    changed = files.getFileStatus(hadoop_path).getModificationTime()
    return f"{changed}-{summary.getFileCount()}-{summary.getLength()}"


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which must not exist yet."""
    hadoop_path, files = _path(spark, path)
    files.create(hadoop_path, False).close()
