"""Parsing raw extract text into typed flight rows.

An extract file is CSV text: comma separated, double-quoted strings, one record
per line, a header on line 1 and a trailing comma on every line (an empty 36th
field).  A data line is well-formed when

* it splits into exactly 36 fields, the last one empty, and every quoted field
  closes with a quote followed by a comma or the line end;
* every non-empty field converts to its column's declared type: integers
  (leading zeros allowed), ``yyyy-mm-dd`` dates, and decimal numbers (or
  ``NaN``) for doubles.

Header lines (line 1 and later lines equal to it) and empty lines are skipped;
every other line is either loaded or rejected.  One regular expression checks
a line's shape and every field's format; Spark's CSV reader (``from_csv``)
splits the lines that pass, and ``try_cast`` converts the fields.  Everything
runs in the JVM on the executors and no schema is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import REPORT_COLUMNS, REPORT_NAMES

N_FIELDS = len(REPORT_COLUMNS)

# Text of a value of each column type: integers (leading zeros allowed),
# decimal numbers or NaN, and yyyy-mm-dd dates.
INT_TEXT = r"[+-]?[0-9]+"
DECIMAL_TEXT = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)"
DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _typed_field(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return r'(?:"[^"]*"|[^,"]*)'
    core = {T.IntegerType: INT_TEXT, T.DoubleType: DECIMAL_TEXT, T.DateType: DATE_TEXT}[type(dtype)]
    return f'(?:"(?:{core})?"|(?:{core})?)'


# A whole well-formed data line: the 35 fields in order, each empty or of its
# column's type (quoted or bare), each followed by a comma, and nothing after
# the last comma (the empty 36th field).  One match checks shape and types.
LINE_PATTERN = "^" + "".join(_typed_field(dtype) + "," for _, dtype in REPORT_COLUMNS) + r"\z"

# All 36 fields as text, for splitting lines that match LINE_PATTERN.
_RAW_SCHEMA = ", ".join(f"f{i} string" for i in range(N_FIELDS + 1))

# Lines that match LINE_PATTERN hold no quote inside a quoted field, so the
# quote doubles as the escape character (backslashes stay ordinary text) and
# whitespace is kept as it is.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

HEADER_BYTES = 32 << 20  # first lines of files that are sent to every task

HEADER, EMPTY, LOADED, REJECTED = "header", "empty", "loaded", "rejected"


def classify_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add ``kind``: header, empty, or data (loaded/rejected is decided by ``parse_lines``).

    A header is line 1 of a file and any later line equal to it.  The first
    lines are one row per file; while they take less than ``HEADER_BYTES`` they
    are sent to all tasks, so that no line is shuffled.  Beyond that, lines
    are joined on their text as well as their file, which spreads evenly even
    when one file holds most lines.
    """
    headers = lines.where(F.col("line_no") == 1).select(file_col, "line", F.lit(True).alias("_is_header"))
    size = headers.agg(F.sum(F.octet_length("line") + F.octet_length(file_col))).first()[0] or 0
    if size < HEADER_BYTES:
        headers = F.broadcast(headers)
    marked = lines.join(headers, [file_col, "line"], "left")
    kind = (
        F.when((F.col("line_no") == 1) | F.col("_is_header"), F.lit(HEADER))
        .when(F.col("line") == "", F.lit(EMPTY))
        .otherwise(F.lit("data"))
    )
    return marked.withColumn("kind", kind).drop("_is_header")


def parse_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Classify every line and convert the data lines.

    Returns the input columns plus ``kind`` (header/empty/loaded/rejected) and
    the 35 typed report columns (null unless loaded).  A data line is matched
    once against ``LINE_PATTERN`` (shape and every field's format), split by
    ``from_csv`` and converted with ``try_cast``; a value that still fails to
    convert (an integer out of range, a date such as 2018-02-30) makes the line
    malformed.  Empty fields, quoted or not, are null.
    """
    classified = classify_lines(lines, file_col)
    is_data = F.col("kind") == "data"
    shaped = classified.withColumn("_shape", is_data & F.col("line").rlike(LINE_PATTERN))
    record = F.when(F.col("_shape"), F.from_csv(F.col("line"), _RAW_SCHEMA, _CSV_OPTIONS))
    with_fields = shaped.withColumn("_r", record)
    texts = []
    for i in range(N_FIELDS):
        field = F.col("_r")[f"f{i}"]
        texts.append(F.when(field != "", field).alias(f"_t{i}"))
    with_text = with_fields.select("*", *texts)
    typed = [
        (F.col(f"_t{i}") if isinstance(dtype, T.StringType) else F.col(f"_t{i}").try_cast(dtype)).alias(name)
        for i, (name, dtype) in enumerate(REPORT_COLUMNS)
    ]
    converted = with_text.select("*", *typed)
    ok = F.col("_shape")
    for i, name in enumerate(REPORT_NAMES):
        ok = ok & (F.col(f"_t{i}").isNull() | F.col(name).isNotNull())
    kind = F.when(is_data, F.when(ok, F.lit(LOADED)).otherwise(F.lit(REJECTED))).otherwise(F.col("kind"))
    out = converted.withColumn("kind", kind)
    keep = [c for c in lines.columns] + ["kind"] + REPORT_NAMES
    return out.select(*keep)


def loaded_rows(parsed: DataFrame, file_col: str = "file_name", source_name: str = "source_file") -> DataFrame:
    """The typed rows of well-formed lines: 35 report columns, the file and the line number."""
    return parsed.where(F.col("kind") == LOADED).select(
        *REPORT_NAMES, F.col(file_col).alias(source_name), F.col("line_no").cast("bigint")
    )


def rejected_lines(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """The quarantine: malformed lines with their file and line number, text unchanged."""
    return parsed.where(F.col("kind") == REJECTED).select(file_col, F.col("line_no").cast("bigint"), "line")


def load_audit(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: arrival time and counts of lines, header, empty, loaded and rejected lines."""
    def count_kind(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).cast("bigint")

    return parsed.groupBy(file_col).agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_kind(HEADER).alias("header_lines"),
        count_kind(EMPTY).alias("empty_lines"),
        count_kind(LOADED).alias("loaded"),
        count_kind(REJECTED).alias("rejected"),
    )


def _sql_convert(text: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return (
            f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR {text} = 'NaN' "
            f"THEN TRY_CAST({text} AS DOUBLE) END"
        )
    if isinstance(dtype, T.DateType):
        return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END"
    return text


def parsed_lines_sql(source: str = "extract_lines") -> str:
    """SQL (DuckDB dialect) giving every line of ``source`` with its kind and typed columns."""
    texts = ", ".join(
        f"nullif(regexp_replace(f[{i + 1}], '^\"(.*)\"$', '\\1'), '') AS t{i}" for i in range(N_FIELDS)
    )
    typed = ", ".join(f"{_sql_convert(f't{i}', dtype)} AS {name}" for i, (name, dtype) in enumerate(REPORT_COLUMNS))
    ok = " AND ".join(f"(t{i} IS NULL OR {name} IS NOT NULL)" for i, name in enumerate(REPORT_NAMES))
    shape = "(?:\"[^\"]*\",|[^,\"]*,){%d}" % N_FIELDS
    return f"""
WITH h AS (SELECT file_name, line AS header FROM {source} WHERE line_no = 1),
c AS (SELECT l.*, CASE WHEN l.line_no = 1 OR l.line = h.header THEN 'header' WHEN l.line = '' THEN 'empty'
                  ELSE 'data' END AS kind
      FROM {source} AS l LEFT JOIN h USING (file_name)),
s AS (SELECT *, kind = 'data' AND regexp_full_match(line, '{shape}') AS shape_ok FROM c),
f AS (SELECT *, CASE WHEN shape_ok THEN regexp_extract_all(line, '("[^"]*"|[^,"]*),', 1) END AS f FROM s),
t AS (SELECT *, {texts} FROM f),
v AS (SELECT *, {typed} FROM t)
SELECT * EXCLUDE (kind), CASE WHEN kind <> 'data' THEN kind WHEN shape_ok AND {ok} THEN 'loaded'
                              ELSE 'rejected' END AS kind FROM v
"""
