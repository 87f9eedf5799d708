"""Cleaning and shaping of the flight table.

Every later analysis works on *cleaned* flights: rows whose five delay-cause
minutes are all recorded.  The shaping operators project the cleaned rows into
the model table (delay regression) and the trip table (routes and graph).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import causes_recorded, city_name
from tarmac.schema import CAUSE_COLUMNS, FLIGHT_KEY, MODEL_COLUMNS


def clean_flights(flights: DataFrame, causes: list[str] = CAUSE_COLUMNS) -> DataFrame:
    """Keep rows whose cause columns are all non-null and not NaN; all columns, repeats kept."""
    return flights.where(causes_recorded(causes))


def cleaning_counts(flights: DataFrame, causes: list[str] = CAUSE_COLUMNS) -> DataFrame:
    """Rows before and after cleaning, in one pass over the table.

    ``rows_before`` counts every row, repeats included; ``rows_after`` counts the
    rows ``clean_flights`` keeps.  Both come from one aggregate over the same
    scan, so neither depends on which columns a later step reads.
    """
    return flights.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(causes_recorded(causes)).cast("bigint").alias("rows_after"),
    )


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by name; absent and repeated names are ignored."""
    return df.drop(*dict.fromkeys(names))


def model_table(cleaned: DataFrame) -> DataFrame:
    """The 11-column table of the delay models.

    Day of month and day of week become doubles (values unchanged); the carrier
    stays text; the label ``DEP_DELAY_NEW`` and the numeric predictors are kept.
    """
    cols = []
    for name in MODEL_COLUMNS:
        c = F.col(name)
        if name in ("DAY_OF_MONTH", "DAY_OF_WEEK"):
            c = c.cast("double")
        cols.append(c.alias(name))
    return cleaned.select(*cols)


def trip_table(cleaned: DataFrame, country: str = "USA") -> DataFrame:
    """The 21-column trip table of the route and graph analyses.

    Origin and destination become ``src``/``dst`` with their states, the
    departure delay floored at zero becomes ``delay``, the city names are cut at
    their first comma and every row gets a constant ``Country``.
    """
    return cleaned.select(
        "DAY_OF_WEEK",
        "FL_DATE",
        "OP_UNIQUE_CARRIER",
        "ORIGIN_AIRPORT_ID",
        F.col("ORIGIN").alias("src"),
        F.col("ORIGIN_STATE_ABR").alias("state_src"),
        "DEST_AIRPORT_ID",
        F.col("DEST").alias("dst"),
        F.col("DEST_STATE_ABR").alias("state_dst"),
        "ARR_DELAY",
        "AIR_TIME",
        "DISTANCE",
        "CARRIER_DELAY",
        "NAS_DELAY",
        "WEATHER_DELAY",
        "SECURITY_DELAY",
        "LATE_AIRCRAFT_DELAY",
        F.col("DEP_DELAY_NEW").alias("delay"),
        city_name("ORIGIN_CITY_NAME").alias("city_src"),
        city_name("DEST_CITY_NAME").alias("city_dst"),
        F.lit(country).alias("Country"),
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column (null equals null, NaN equals NaN).

    Equal rows are brought together before they are compared, so a task holds
    the rows of one shuffle partition and not those of a whole input split.
    """
    exact = [name for name, kind in df.dtypes if kind not in ("float", "double")]
    return (df.repartition(*exact) if exact else df).distinct()


def preview_rows(df: DataFrame, n: int = 50, order: list[str] = FLIGHT_KEY + ["loaded_at"]) -> DataFrame:
    """The first ``n`` rows by a fixed sort order, numbered by ``position`` from 1.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``n`` rows, so no full sort of the table happens.  The
    numbering window then runs over at most ``n`` rows.
    """
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)
