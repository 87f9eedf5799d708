"""Streaming jobs: results equal the batch definitions across batches, restarts and late deliveries."""

from __future__ import annotations


from pyspark.sql import functions as F

from tarmac.operators import versions
from tarmac.operators.cleaning import clean_flights
from tarmac.sources.extract_text import loaded_rows, parse_lines
from tarmac.sources.tables import read_flights, read_table
from tarmac.streaming import current_versions, extract_files
from tests.conftest import rows_of


def _stream(spark, landing, schema, files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(landing)


def test_extract_stream_resumes_without_loss_or_repeats(spark, tmp_path, small_dir):
    lines = read_table(spark, small_dir, "extract_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    lines.where(F.col("file_name").isin(files[:5])).repartition(3, "file_name").write.parquet(f"{landing}/a")
    extract_files.run_extract_stream(spark, f"{landing}/*", table, ckpt, 2).awaitTermination()
    # The stream stops; the other files arrive; a restarted stream picks up from its checkpoint.
    lines.where(~F.col("file_name").isin(files[:5])).repartition(4, "file_name").write.parquet(f"{landing}/b")
    extract_files.run_extract_stream(spark, f"{landing}/*", table, ckpt, 2).awaitTermination()
    extract_files.run_extract_stream(spark, f"{landing}/*", table, ckpt, 2).awaitTermination()
    expected = loaded_rows(parse_lines(lines))
    assert rows_of(extract_files.streamed_flights(spark, table)) == rows_of(expected)
    bad = parse_lines(lines).where("kind = 'rejected'").count()
    assert extract_files.streamed_quarantine(spark, table).count() == bad


def _current(flights):
    return versions.latest_versions(flights)


def _expected_daily(flights):
    return _current(flights).groupBy("FL_DATE", "ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("DEP_DELAY").alias("departed"),
        F.count_if(F.col("DEP_DEL15") == 1).cast("bigint").alias("delayed"),
        F.coalesce(F.sum("DEP_DELAY_NEW"), F.lit(0.0)).alias("total_delay"),
    )


def _expected_carrier(flights):
    return clean_flights(_current(flights)).groupBy("OP_UNIQUE_CARRIER").agg(
        F.sum("DEP_DELAY_NEW").alias("total_delay"), F.count(F.lit(1)).alias("flights")
    )


def test_delay_streams_count_latest_versions_whatever_the_arrival_order(spark, tmp_path, small_dir):
    flights = read_flights(spark, small_dir)
    stamps = sorted(r[0] for r in flights.select("loaded_at").distinct().collect())
    landing = str(tmp_path / "in")
    # Newest deliveries land first, the oldest last: late and out-of-order arrival.
    newest, oldest = stamps[len(stamps) // 2 :], stamps[: len(stamps) // 2]
    flights.where(F.col("loaded_at").isin(newest)).repartition(3, "loaded_at").write.parquet(f"{landing}/1")
    schema = flights.schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    current_versions.run_current_version_stream(spark, _stream(spark, f"{landing}/*", schema), out, ckpt).awaitTermination()
    flights.where(F.col("loaded_at").isin(oldest)).repartition(3, "loaded_at").write.parquet(f"{landing}/2")
    flights.where(F.col("loaded_at").isin(newest[:2])).write.parquet(f"{landing}/3")  # a repeated delivery
    current_versions.run_current_version_stream(
        spark, _stream(spark, f"{landing}/*", schema, 2), out, ckpt).awaitTermination()
    assert rows_of(current_versions.daily_origin_delays(spark, out)) == rows_of(_expected_daily(flights))
    assert rows_of(current_versions.carrier_delay_totals(spark, out)) == rows_of(_expected_carrier(flights))
    assert rows_of(current_versions.current_flights(spark, out).select(*flights.columns)) == rows_of(_current(flights))


def test_reexecuted_batch_changes_nothing(spark, tmp_path, small_dir):
    flights = read_flights(spark, small_dir)
    out = str(tmp_path / "out")
    stamps = sorted(r[0] for r in flights.select("loaded_at").distinct().collect())
    first = flights.where(F.col("loaded_at").isin(stamps[::2]))
    second = flights.where(~F.col("loaded_at").isin(stamps[::2]))
    current_versions.apply_batch(spark, first, out, 0)
    current_versions.apply_batch(spark, second, out, 1)
    # Batch 1 runs again, as after a failure before its commit: its staged merge is reused.
    current_versions.apply_batch(spark, second, out, 1)
    current_versions.apply_batch(spark, first, out, 2)
    assert rows_of(current_versions.daily_origin_delays(spark, out)) == rows_of(_expected_daily(flights))
    assert rows_of(current_versions.carrier_delay_totals(spark, out)) == rows_of(_expected_carrier(flights))


def test_revised_flight_replaces_its_contribution(spark, tmp_path):
    import datetime as dt

    # Made-up deliveries of one flight: the revision removes its cause minutes.
    schema = ("YEAR int, MONTH int, FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
              "DEP_DELAY double, DEP_DELAY_NEW double, DEP_DEL15 double, CARRIER_DELAY double, WEATHER_DELAY double, "
              "NAS_DELAY double, SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double, loaded_at timestamp")
    d = dt.date(2019, 1, 1)
    first = (2019, 1, d, "AA", 1, "ATL", 30.0, 30.0, 1.0, 10.0, 0.0, 0.0, 0.0, 20.0, dt.datetime(2019, 2, 1))
    second = (2019, 1, d, "AA", 1, "ATL", 30.0, 30.0, 1.0, None, None, None, None, None, dt.datetime(2019, 4, 1))
    other = (2019, 1, d, "AA", 2, "ATL", 5.0, 5.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2019, 2, 1))
    out = str(tmp_path / "out")
    current_versions.apply_batch(spark, spark.createDataFrame([first, other], schema), out, 0)
    got = [(r.total_delay, r.flights) for r in current_versions.carrier_delay_totals(spark, out).collect()]
    assert got == [(35.0, 2)]
    current_versions.apply_batch(spark, spark.createDataFrame([second, first], schema), out, 1)
    got = [(r.total_delay, r.flights) for r in current_versions.carrier_delay_totals(spark, out).collect()]
    assert got == [(5.0, 1)]
    daily = current_versions.daily_origin_delays(spark, out).collect()
    assert [(r.flights, r.delayed, r.total_delay) for r in daily] == [(2, 1, 35.0)]


def test_batch_stopped_before_commit_is_invisible_and_redone(spark, tmp_path, small_dir):
    flights = read_flights(spark, small_dir)
    out = str(tmp_path / "out")
    stamps = sorted(r[0] for r in flights.select("loaded_at").distinct().collect())
    first = flights.where(F.col("loaded_at").isin(stamps[::2]))
    second = flights.where(~F.col("loaded_at").isin(stamps[::2]))
    current_versions.apply_batch(spark, first, out, 0)
    # Batch 1 wrote its current rows, then stopped before its aggregates and commit.
    logs = current_versions._logs(spark, out)
    logs["current"].write(_current(second.limit(5)), "b000000000001")
    assert rows_of(current_versions.current_flights(spark, out).select(*flights.columns)) == rows_of(_current(first))
    current_versions.apply_batch(spark, second, out, 1)
    assert rows_of(current_versions.daily_origin_delays(spark, out)) == rows_of(_expected_daily(flights))
    assert rows_of(current_versions.current_flights(spark, out).select(*flights.columns)) == rows_of(_current(flights))


def test_merge_stopped_before_commit_leaves_the_table_intact(spark, tmp_path, small_dir):
    from tarmac.sources.partition_log import PartitionLog

    flights = read_flights(spark, small_dir)
    table = str(tmp_path / "current")
    first = versions.merge_latest(spark, flights.where("MONTH <= 6"), table)
    before = rows_of(first)
    # A merge that wrote its run but never committed it.
    PartitionLog(spark, table, [versions.MERGE_PARTITION]).write(
        versions.with_flight_month(flights.limit(10)), "rstopped"
    )
    assert rows_of(versions.read_current(spark, table, flights.columns)) == before
    done = versions.merge_latest(spark, flights, table)
    assert rows_of(done) == rows_of(_current(flights))


def test_carrier_totals_empty_until_a_clean_flight_arrives(spark, tmp_path):
    import datetime as dt

    # A made-up delivery whose only flight has no cause minutes.
    schema = ("YEAR int, MONTH int, FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
              "DEP_DELAY double, DEP_DELAY_NEW double, DEP_DEL15 double, CARRIER_DELAY double, WEATHER_DELAY double, "
              "NAS_DELAY double, SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double, loaded_at timestamp")
    row = (2019, 1, dt.date(2019, 1, 1), "AA", 1, "ATL", 3.0, 3.0, 0.0, None, None, None, None, None,
           dt.datetime(2019, 2, 1))
    out = str(tmp_path / "out")
    current_versions.apply_batch(spark, spark.createDataFrame([row], schema), out, 0)
    assert current_versions.carrier_delay_totals(spark, out).count() == 0
    assert current_versions.daily_origin_delays(spark, out).count() == 1
