"""Stored tables: what counts as missing, rows without a month, and empty deliveries."""

import pytest
from pyspark.sql import functions as F

from tarmac import session
from tarmac.functions.columns import DECIMAL_PATTERN
from tarmac.operators.versions import merge_latest
from tarmac.sources import storage, tables
from tarmac.sources.extract_text import LINE_PATTERN
from tarmac.sources.partition_log import PartitionLog


def test_a_failed_read_is_not_a_missing_table(spark, tmp_path):
    log = PartitionLog(spark, str(tmp_path / "table"), ["month"])
    assert log.read() is None
    (tmp_path / "table" / "_commits").mkdir(parents=True)
    (tmp_path / "table" / "_commits" / "part-0.parquet").write_text("damaged for the test")
    broken = PartitionLog(spark, str(tmp_path / "table"), ["month"], str(tmp_path / "table" / "_commits"))
    with pytest.raises(Exception):
        broken.read().collect()


def test_rows_without_a_partition_value_are_kept(spark, tmp_path):
    log = PartitionLog(spark, str(tmp_path / "table"), ["month"])
    rows = log.write(spark.createDataFrame([(1, 5), (2, None)], "id int, month int"), "r1")
    log.commit("r1", 1, rows)
    assert sorted(r["id"] for r in log.read().collect()) == [1, 2]


def test_an_empty_delivery_gives_an_empty_table(spark, small_dir, tmp_path):
    flights = spark.read.parquet(tables.table_path(small_dir, "ontime"))
    assert merge_latest(spark, flights.where("false"), str(tmp_path / "current")).count() == 0


def test_patterns_reject_a_trailing_line_end(spark):
    texts = spark.createDataFrame([("12\n", "," * 35 + "\r"), ("12", "," * 35)], "number string, line string")
    found = texts.select(F.col("number").rlike(DECIMAL_PATTERN), F.col("line").rlike(LINE_PATTERN)).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True)]


def test_job_folder_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    uri = "file:///data/tables"
    before = session.job_dir(spark, "job", uri)
    monkeypatch.chdir(tmp_path)
    assert session.job_dir(spark, "job", uri) == before
    assert storage.qualified(spark, uri) == "file:/data/tables"
