"""Column profiles of a flight table: summary statistics and pairwise correlation.

Both profiles read each column once and leave a handful of rows per task, so the
shuffle is tiny whatever the table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import MODEL_NUMERIC_COLUMNS, REPORT_NAMES

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.FloatType, T.DoubleType, T.DecimalType)


_SUMMARIES = "column int, n bigint, mean double, squares double, least double, most double"


def _task_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task's rows: number of values, mean, centred sum of squares, minimum and maximum of each column with values."""
    centres, found = {}, {}
    with np.errstate(invalid="ignore", over="ignore"):
        for batch in batches:
            for i, column in enumerate(batch.columns):
                values = column.drop_null().to_numpy()
                if not len(values):
                    continue
                # Values are taken about the first one, so that a constant column has no deviation at all.
                off = values - centres.setdefault(i, values[0] if np.isfinite(values[0]) else 0.0)
                n, total, squares, least, most = found.get(i, (0, 0.0, 0.0, np.nan, -np.inf))
                # NaN is above every number: a minimum only if there is nothing else.
                found[i] = (n + len(values), total + off.sum(), squares + off @ off, np.fmin(least, np.fmin.reduce(values)), np.maximum(most, values.max()))
        rows = [(i, n, centres[i] + total / n, squares - total * total / n, least, most) for i, (n, total, squares, least, most) in found.items()]
    if rows:
        types = [pa.int32(), pa.int64()] + [pa.float64()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["column", "n", "mean", "squares", "least", "most"])


def describe_columns(df: DataFrame, columns: list[str] = REPORT_NAMES) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, one row per column.

    Numeric columns fill the numeric fields (as doubles); NaN sorts above every
    number, so it makes the mean, deviation and maximum NaN.  Text columns fill
    ``text_min``/``text_max`` by byte order; date columns give them as
    ``yyyy-mm-dd``.  A column without values has ``value_count`` 0 and nulls.

    Each task reduces its numbers column by column and returns one row per
    column; these are merged about a common centre.  Text columns get one
    aggregate without groups.  The two passes read disjoint columns, so
    together they read each column once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(types[c], _NUMERIC)]
    textual = [c for c in columns if c not in numeric]
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    parts = []
    if numeric:
        numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(numeric)])
        column = Window.partitionBy("column")
        off = F.col("mean") - F.min("mean").over(column)
        merged = numbers.mapInArrow(_task_summaries, _SUMMARIES).withColumn("off", off).groupBy("column").agg(
            F.sum("n").alias("value_count"),
            (F.min("mean") + F.sum(F.col("n") * F.col("off")) / F.sum("n")).alias("mean"),
            (F.sum(F.col("squares") + F.col("n") * F.col("off") ** 2) - F.sum(F.col("n") * F.col("off")) ** 2 / F.sum("n")).alias("squares"),
            F.min("least").alias("min_value"),
            F.max("most").alias("max_value"),
        )
        stddev = F.when(F.col("value_count") > 1, F.sqrt(F.when(F.col("squares") < 0, 0.0).otherwise(F.col("squares")) / (F.col("value_count") - 1)))
        name = F.element_at(F.array(*[F.lit(c) for c in numeric]), F.col("column") + 1)
        nums = merged.select(name.alias("column_name"), "value_count", "mean", stddev.alias("stddev"), "min_value", "max_value")
        parts.append(nums.select("*", null_s.alias("text_min"), null_s.alias("text_max")))
    if textual:

        def as_text(name: str):
            if isinstance(types[name], (T.DateType, T.TimestampType)):
                return F.date_format(F.col(name), "yyyy-MM-dd")
            return F.col(name).cast("string")

        aggs = []
        for i, c in enumerate(textual):
            aggs += [F.count(c).alias(f"n{i}"), F.min(as_text(c)).alias(f"lo{i}"), F.max(as_text(c)).alias(f"hi{i}")]
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.col(f"n{i}").alias("value_count"),
                    null_d.alias("mean"), null_d.alias("stddev"), null_d.alias("min_value"), null_d.alias("max_value"),
                    F.col(f"lo{i}").alias("text_min"), F.col(f"hi{i}").alias("text_max"),
                )
                for i, c in enumerate(textual)
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    stats = parts[0]
    for part in parts[1:]:
        stats = stats.unionByName(part)
    # Every requested column gets a row, also when the table has no rows at all.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("value_count"), F.lit(0)).cast("bigint").alias("value_count"),
        "mean", "stddev", "min_value", "max_value", "text_min", "text_max",
    )


_MOMENTS = "a int, b int, n bigint, mean_a double, mean_b double, saa double, sbb double, sab double"


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task's rows: how many have both columns, for every pair, with means and centred sums of products.

    Values are taken about the first one of their column, so that a constant
    column has no variance at all.  What is not finite counts as NaN.
    """
    total = base = None
    for batch in batches:
        raw = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        there = np.column_stack([column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns])
        finite = there & np.isfinite(raw)
        if base is None:
            base, total = np.full(raw.shape[1], np.nan), 0
        first = raw[finite.argmax(axis=0), np.arange(raw.shape[1])]
        base = np.where(np.isnan(base) & finite.any(axis=0), first, base)
        values = np.where(finite, raw - np.nan_to_num(base), 0.0)
        seen, odd = there.astype(np.float64), (there & ~finite).astype(np.float64)
        total = total + np.stack([seen.T @ seen, values.T @ seen, (values**2).T @ seen, values.T @ values, odd.T @ seen])
    if base is None:
        return
    n, sums, squares, products, odd = total
    a, b = np.triu_indices(len(base))
    count = np.maximum(n, 1)
    mean, centred = np.nan_to_num(base)[:, None] + sums / count, squares - sums**2 / count
    cross = products - sums * sums.T / count
    mean, centred, cross = (np.where(bad > 0, np.nan, m) for m, bad in ((mean, odd), (centred, odd), (cross, odd + odd.T)))
    columns = [a.astype(np.int32), b.astype(np.int32), n[a, b].astype(np.int64), mean[a, b], mean[b, a], centred[a, b], centred[b, a], cross[a, b]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n", "mean_a", "mean_b", "saa", "sbb", "sab"])


def correlation_matrix(df: DataFrame, columns: list[str] = MODEL_NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns: ``col_a, col_b, r``.

    Each pair uses the rows where both values are non-null.  ``r`` is null with
    fewer than two such rows or when either column is constant over them; the
    diagonal is 1 or null and ``r(a, b) = r(b, a)`` exactly, since each
    unordered pair is computed once and mirrored.  Every task multiplies its
    columns as matrices and returns one row per pair, whatever its number of
    rows; these are then merged about a common centre.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    moments = numbers.mapInArrow(_task_moments, _MOMENTS).where("n > 0")
    pair = Window.partitionBy("a", "b")
    off = [(F.col(c) - F.min(c).over(pair)).alias(f"off_{c[-1]}") for c in ("mean_a", "mean_b")]
    merged = moments.select("*", *off).groupBy("a", "b").agg(
        *[
            (F.sum(F.col(s) + F.col("n") * F.col(x) * F.col(y)) - F.sum(F.col("n") * F.col(x)) * F.sum(F.col("n") * F.col(y)) / F.sum("n")).alias(s)
            for s, x, y in (("saa", "off_a", "off_a"), ("sbb", "off_b", "off_b"), ("sab", "off_a", "off_b"))
        ]
    )
    r = F.when(
        F.col("a") == F.col("b"), F.when(F.col("saa") > 0, F.lit(1.0))
    ).otherwise(F.when((F.col("saa") > 0) & (F.col("sbb") > 0), F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb"))))
    upper = merged.select("a", "b", r.alias("r"))
    forward, backward = F.struct("a", "b", "r"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    both = upper.select(F.inline(F.when(F.col("a") == F.col("b"), F.array(forward)).otherwise(F.array(forward, backward))))
    # Every ordered pair gets a row, also when the table has no rows at all.
    places = [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    grid = df.sparkSession.createDataFrame(places, "a int, b int, col_a string, col_b string")
    return grid.join(both, ["a", "b"], "left").select("col_a", "col_b", "r")
