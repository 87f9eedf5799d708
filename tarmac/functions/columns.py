"""Scalar column functions.

Each function returns a ``Column`` built from Spark SQL built-ins, so the
expressions stay JVM-side, take part in whole-stage code generation and can be
pushed towards the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import CAUSE_COLUMNS

# A plain decimal number with optional sign: "12", "-3.5", ".5", "7.".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_nan(c: str | Column) -> Column:
    """True for a non-null value that is not NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def causes_recorded(columns: Iterable[str] = CAUSE_COLUMNS) -> Column:
    """True when every delay-cause column is recorded (non-null and not NaN).

    Written as separate ``IS NOT NULL`` terms rather than ``dropna`` so that
    the null checks are pushed into the Parquet scan as filters.
    """
    cond = None
    for name in columns:
        term = not_nan(name)
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def city_name(c: str | Column) -> Column:
    """Text before the first comma, untrimmed; the whole text if it has none.

    ``"Aa/Bb, CC"`` gives ``"Aa/Bb"``; null stays null.
    """
    return F.substring_index(_col(c), ",", 1)


def node_label(c: str | Column) -> Column:
    """Map label of an airport code: every underscore becomes a space."""
    return F.translate(_col(c), "_", " ")


def link_weight(count: str | Column, step: int = 20) -> Column:
    """Map link weight: ``count div step + 1`` with integer division (1-19 -> 1, 20 -> 2)."""
    return F.call_function("div", _col(count).cast("bigint"), F.lit(step).cast("bigint")) + F.lit(1)


def node_size(degree: str | Column) -> Column:
    """Circle size of a map airport: the square root of its link degree."""
    return F.sqrt(_col(degree).cast("double"))


def decimal_text_to_double(c: str | Column) -> Column:
    """Convert text holding a decimal number to double; anything else gives null.

    Surrounding spaces are ignored.  Empty strings, ``N/A``, exponents and
    Java-style suffixes such as ``1.5d`` all give null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
