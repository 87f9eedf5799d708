"""Round trip of typed flight rows through extract text and the line parser."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tarmac.schema import REPORT_COLUMNS, REPORT_NAMES
from tarmac.sources.extract_text import parse_lines

# Text a city or code field may hold: letters, digits, spaces, commas, slashes and accents, no quotes.
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ019 ,/-éñÅ")), max_size=12)


def _value(dtype):
    if isinstance(dtype, T.IntegerType):
        return st.one_of(st.none(), st.integers(min_value=0, max_value=2_000_000))
    if isinstance(dtype, T.DoubleType):
        return st.one_of(st.none(), st.just(float("nan")),
                         st.integers(min_value=-99999, max_value=99999).map(lambda c: c / 100))
    if isinstance(dtype, T.DateType):
        return st.one_of(st.none(), st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)))
    return st.one_of(st.none(), TEXT)


ROWS = st.tuples(*[_value(dtype) for _, dtype in REPORT_COLUMNS])


def _field(value, dtype, zero_pad: bool) -> str:
    if value is None:
        return ""
    if isinstance(dtype, T.IntegerType):
        return f"{value:04d}" if zero_pad else str(value)
    if isinstance(dtype, T.DoubleType):
        return "NaN" if math.isnan(value) else f"{value:.2f}"
    if isinstance(dtype, T.DateType):
        return value.isoformat()
    return f'"{value}"'


def _line(row, zero_pad: bool) -> str:
    return "".join(_field(v, dtype, zero_pad) + "," for v, (_, dtype) in zip(row, REPORT_COLUMNS))


def _expected(row):
    out = []
    for v, (_, dtype) in zip(row, REPORT_COLUMNS):
        if isinstance(dtype, T.StringType) and v == "":
            v = None
        out.append("nan" if isinstance(v, float) and math.isnan(v) else v)
    return tuple(out)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(rows=st.lists(ROWS, min_size=1, max_size=60), pad=st.booleans())
def test_rows_survive_the_text_round_trip(spark, rows, pad):
    header = ",".join(f'"{n}"' for n in REPORT_NAMES) + ","
    lines = [header] + [_line(r, pad) for r in rows]
    # Damaged copies of the first row: cut short, one field too many, a broken number.
    damaged = [lines[1][:-1], lines[1] + "7,", lines[1].replace(",", ",12..0", 1) if "," in lines[1] else "x"]
    texts = lines + damaged
    df = spark.createDataFrame(
        [("f.csv", i + 1, t, dt.datetime(2020, 1, 1)) for i, t in enumerate(texts)],
        "file_name string, line_no bigint, line string, received_at timestamp",
    )
    got = {r.line_no: r for r in parse_lines(df).collect()}
    for i, row in enumerate(rows, start=2):
        parsed = got[i]
        assert parsed.kind == "loaded", texts[i - 1]
        values = tuple("nan" if isinstance(parsed[n], float) and math.isnan(parsed[n]) else parsed[n]
                       for n in REPORT_NAMES)
        assert values == _expected(row)
    for j in range(len(lines) + 1, len(texts) + 1):
        assert got[j].kind == "rejected", texts[j - 1]
