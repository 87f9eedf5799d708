"""Extract-file and archive loading: parsing rules, quarantine, audits and restarts."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from tarmac.plans import ingest
from tarmac.sources import loads
from tarmac.sources import archives as zips
from tarmac.sources.archives import choose_member, parse_archives, unpack_archives
from tarmac.sources.csv_files import read_extract_files
from tarmac.sources.extract_text import parse_lines, parsed_lines_sql
from tests.conftest import assert_matches_sql, rows_of

SQL_QUERIES = [
    (n, getattr(ingest, n), getattr(ingest, n.upper() + "_SQL"))
    for n in ["ingest_extract_files", "malformed_extract_lines", "extract_load_audit", "ingest_and_clean_extract"]
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
def test_query_matches_sql_on_odd_tables(spark, odd_dir, name, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


HEADER = ",".join(f'"{c}"' for c in ["YEAR", "MONTH"] + [f"C{i}" for i in range(33)]) + ","
GOOD = ('2019,1,5,6,2019-01-05,"AA",19805,0101,10397,1039707,30397,"ATL","Atlanta, GA","GA",14100,1410005,34100,'
        '"PHL","Philadelphia, PA","PA",0005,-3.00,0.00,0.00,0210,NaN,0.00,120.00,1.00,666.00,,,,,,')


def _lines(spark, texts):
    # Made-up extract lines for the parser tests.
    rows = [("f.csv", i + 1, t, dt.datetime(2019, 2, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")


def test_parser_rules_on_hand_made_lines(spark):
    texts = [
        HEADER,
        GOOD,
        "",
        HEADER,
        GOOD.replace("-3.00", "12..0"),
        GOOD.replace("-3.00", "N/A"),
        GOOD[:-1],
        GOOD + "7,",
        GOOD.replace('"Atlanta, GA"', '"Atlanta, GA'),
        GOOD.replace("2019-01-05", "2019-02-30"),
        GOOD.replace('"AA"', '""'),
        GOOD.replace('"GA"', '"GA\\"'),
    ]
    parsed = {r.line_no: r for r in parse_lines(_lines(spark, texts)).collect()}
    kinds = [parsed[i].kind for i in range(1, len(texts) + 1)]
    assert kinds == ["header", "loaded", "empty", "header", "rejected", "rejected", "rejected", "rejected",
                     "rejected", "rejected", "loaded", "loaded"]
    good = parsed[2]
    assert good.ORIGIN_CITY_NAME == "Atlanta, GA" and good.DEP_TIME == 5 and good.OP_CARRIER_FL_NUM == 101
    assert good.FL_DATE == dt.date(2019, 1, 5) and str(good.ARR_DELAY) == "nan" and good.CARRIER_DELAY is None
    assert parsed[11].OP_UNIQUE_CARRIER is None
    assert parsed[12].ORIGIN_STATE_ABR == "GA\\" and parsed[12].ORIGIN == "ATL"


def test_every_nonempty_nonheader_line_is_loaded_or_quarantined(spark, odd_dir):
    loaded = ingest.ingest_extract_files(spark, odd_dir).count()
    bad = ingest.malformed_extract_lines(spark, odd_dir).count()
    audit = ingest.extract_load_audit(spark, odd_dir).collect()
    assert loaded == sum(r.loaded for r in audit) and bad == sum(r.rejected for r in audit)
    for r in audit:
        assert r.lines == r.header_lines + r.empty_lines + r.loaded + r.rejected


def test_stopped_load_is_invisible_and_rerun_loads_each_file_once(spark, tmp_path, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "extract_lines.parquet"))
    table = str(tmp_path / "load")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = lines.where(lines.file_name.isin(files[: len(files) // 2]))
    # A run that wrote its rows but stopped before committing: its rows must stay invisible.
    parsed = parse_lines(first)
    from pyspark.sql import functions as F
    from tarmac.sources.extract_text import loaded_rows

    loaded_rows(parsed).withColumn("load_id", F.lit("stopped")).write.partitionBy("YEAR", "MONTH").parquet(
        f"{table}/flights"
    )
    loads.load_extract_files(spark, first, table)
    loads.load_extract_files(spark, lines, table)
    loads.load_extract_files(spark, lines, table)
    got = loads.loaded_flights(spark, table)
    expected = parse_lines(lines).where("kind = 'loaded'").count()
    assert got.count() == expected
    assert got.select("source_file", "line_no").distinct().count() == expected


def _brute_force_archive_lines(tables_dir: str) -> pd.DataFrame:
    """Unzip every archive with plain Python: the lines of its first CSV member."""
    archives = pd.read_parquet(os.path.join(tables_dir, "extract_archives.parquet"))
    out = []
    for name, content, received in zip(archives.archive_name, archives.content, archives.received_at):
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            member = choose_member(zf.namelist())
        except zipfile.BadZipFile:
            continue
        if member is None:
            continue
        text = zf.read(member).decode("utf-8", errors="replace")
        lines = text.split("\n")
        if text.endswith("\n"):
            lines.pop()
        out += [(name, i + 1, line, received) for i, line in enumerate(lines)]
    return pd.DataFrame(out, columns=["file_name", "line_no", "line", "received_at"])


def test_archives_match_brute_force_unzip(spark, small_dir):
    lines = _brute_force_archive_lines(small_dir)
    con = duckdb.connect()
    con.register("archive_lines", lines)
    sql = f"SELECT * FROM ({parsed_lines_sql('archive_lines')}) WHERE kind = 'loaded'"
    expected = sorted(
        ((r[0], r[1]) for r in con.execute(f"SELECT file_name, line_no FROM ({sql})").fetchall())
    )
    got = ingest.ingest_extract_archives(spark, small_dir)
    assert sorted((r.archive_name, r.line_no) for r in got.select("archive_name", "line_no").collect()) == expected
    audit = {r.archive_name: r for r in ingest.archive_load_audit(spark, small_dir).collect()}
    archives = pd.read_parquet(os.path.join(small_dir, "extract_archives.parquet"))
    assert set(audit) == set(archives.archive_name)
    assert sum(r.loaded for r in audit.values()) == len(expected)
    for r in audit.values():
        if not r.opened:
            assert r.member is None and r.loaded == 0 and r.rejected == 0


def test_archive_member_choice_and_damaged_archives(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("readme.html", "<p>made up</p>")
        zf.writestr("b.CSV", HEADER + "\n" + GOOD + "\n")
        zf.writestr("a.csv", HEADER + "\n" + GOOD + "\n" + GOOD[:-1] + "\n")
    good = buf.getvalue()
    rows = [("ok.zip", good, dt.datetime(2019, 2, 1)), ("cut.zip", good[: len(good) // 2], dt.datetime(2019, 2, 1))]
    archives = spark.createDataFrame(rows, "archive_name string, content binary, received_at timestamp")
    status, parsed = parse_archives(unpack_archives(archives))
    st = {r.archive_name: (r.opened, r.member) for r in status.collect()}
    assert st == {"ok.zip": (True, "a.csv"), "cut.zip": (False, None)}
    kinds = sorted((r.line_no, r.kind) for r in parsed.collect())
    assert kinds == [(1, "header"), (2, "loaded"), (3, "rejected")]


def test_csv_files_round_trip_to_the_same_parse(spark, tmp_path, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "extract_lines.parquet"))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        text = "\n".join(line for _, line in sorted(rows)) + "\n"
        (tmp_path / name).write_text(text, encoding="utf-8")
    read = read_extract_files(spark, str(tmp_path))
    assert rows_of(read.select("file_name", "line_no", "line")) == rows_of(lines.select("file_name", "line_no", "line"))
    expected = parse_lines(lines).select("file_name", "line_no", "kind")
    got = parse_lines(read).select("file_name", "line_no", "kind")
    assert rows_of(got) == rows_of(expected)


def test_lines_of_a_large_file_are_numbered_across_tasks(spark, tmp_path):
    """Made-up files cut into blocks of a few lines; carriage returns and separators other than line feeds stay."""
    long = [f"{i}," + "é" * (i % 90) + ("\r" if i % 7 == 0 else "") for i in range(5000)]
    (tmp_path / "long.csv").write_bytes("\n".join(long).encode() + b"\n")
    (tmp_path / "short.csv").write_bytes("a\n\nb\x0bc\u2028d".encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    block, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {name: spark.conf.get(name) for name in (block, cost)}
    try:
        spark.conf.set(block, "20000")
        spark.conf.set(cost, "0")
        lines = read_extract_files(spark, str(tmp_path))
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
        blocks = spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = {("long.csv", i): line for i, line in enumerate(long, 1)}
    expected |= {("short.csv", i): line for i, line in enumerate(["a", "", "b\x0bc\u2028d"], 1)}
    assert blocks > 10 and got == expected


def test_members_are_unpacked_in_pieces(monkeypatch):
    """Letters and lines that lie across two pieces stay whole; a damaged member gives no lines at all."""
    lines = ["é日" * 5, "", "x" * 40, "last"]
    for text, piece in [("\n".join(lines), 1), ("\n".join(lines) + "\n", 7), ("\n".join(lines), 1000)]:
        monkeypatch.setattr(zips, "PIECE_BYTES", piece)
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("a.csv", text)
        frames = list(zips.unpack_archive("a.zip", buf.getvalue(), None))
        found = pd.concat(frames[1:])
        assert list(found.line) == lines and list(found.line_no) == [1, 2, 3, 4]
        damaged = buf.getvalue().replace(b"last", b"lost")
        assert [f.line_no.isna().all() for f in zips.unpack_archive("a.zip", damaged, None)] == [True]


def test_delivery_without_any_year(spark, tmp_path):
    """All rows lack YEAR and MONTH, so the stored table's folder names do not show the columns' types."""
    causes = GOOD.replace("2019,1,", ",,", 1)[:-6] + ",1,2,3,4,5,"
    table = str(tmp_path / "load")
    cleaned = loads.load_and_clean(spark, _lines(spark, [HEADER, causes, GOOD.replace("2019,1,", ",,", 1)]), table)
    assert dict(cleaned.dtypes)["YEAR"] == "int"
    assert [(r.YEAR, r.MONTH, r.line_no, r.LATE_AIRCRAFT_DELAY) for r in cleaned.collect()] == [(None, None, 2, 5.0)]
    assert loads.loaded_flights(spark, table).count() == 2


def test_only_months_with_new_files_are_cleaned_again(spark, tmp_path):
    table = str(tmp_path / "load")
    good = GOOD[:-6] + ",1,2,3,4,5,"
    first = _lines(spark, [HEADER, good, good.replace("2019,1,", "2019,2,", 1)])
    loads.load_and_clean(spark, first, table)
    second = _lines(spark, [HEADER, good.replace("2019,1,", "2019,2,", 1)]).withColumn("file_name", lit("g.csv"))
    both = first.union(second)
    assert loads.load_and_clean(spark, both, table).count() == 3
    assert loads.load_and_clean(spark, both, table).count() == 3
    runs = spark.read.parquet(f"{table}/cleaned/_commits").groupBy("run").agg(sort_array(collect_list("MONTH"))).collect()
    assert sorted(r[1] for r in runs) == [[1, 2], [2]]
