"""Carrier and route rankings by delay and traffic.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
carrier or hub airport is summed inside each task before the shuffle.  Top-k
cuts are ``orderBy().limit()`` top-k plans; the numbering window that follows
runs over at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import CARRIER


def _numbered(top: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the (already cut) rows of ``top`` from 1 in ``order``."""
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *top.columns)


def carrier_delay_totals(cleaned: DataFrame, carrier: str = CARRIER, delay: str = "DEP_DELAY_NEW") -> DataFrame:
    """Sum of departure delay minutes per carrier code (codes compared exactly)."""
    return cleaned.groupBy(carrier).agg(F.sum(delay).alias("total_delay"))


def top_delay_carriers(totals: DataFrame, k: int = 10, carrier: str = CARRIER) -> DataFrame:
    """The ``k`` carriers with the largest total delay, ties by code, null totals last."""
    order = [F.col("total_delay").desc_nulls_last(), F.col(carrier).asc()]
    top = totals.orderBy(*order).limit(k)
    return _numbered(top, order).select("rank", carrier, "total_delay")


def monthly_carrier_delay_totals(cleaned: DataFrame, carrier: str = CARRIER) -> DataFrame:
    """Total delay and number of flights per year, month and carrier."""
    return cleaned.groupBy("YEAR", "MONTH", carrier).agg(
        F.sum("DEP_DELAY_NEW").alias("total_delay"),
        F.count(F.lit(1)).alias("flights"),
    )


def attach_carrier_names(ranked: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier_name`` from the carrier list (exact code match, null when unlisted).

    The ranking has at most ``k`` rows and the carrier list one row per code;
    adaptive execution broadcasts whichever side its measured size allows.
    """
    names = carriers.select(F.col("carrier_code"), F.col("carrier_name"))
    joined = ranked.join(names, ranked[CARRIER] == names["carrier_code"], "left")
    return joined.select(*[ranked[c] for c in ranked.columns], names["carrier_name"]).orderBy("rank")


def route_mean_delay(edges: DataFrame, origin: str = "ATL", threshold: float = 0.0) -> DataFrame:
    """Routes leaving ``origin`` ranked by the mean delay of their delayed flights.

    Means are compared rounded to 9 decimal places, ties by destination.  The
    ranking window is partitioned by the (single) origin and runs over at most
    one row per destination airport.
    """
    delayed = edges.where((F.col("src") == origin) & (F.col("delay") > threshold))
    means = delayed.groupBy("src", "dst").agg(F.avg("delay").alias("mean_delay"))
    w = Window.partitionBy("src").orderBy(F.round("mean_delay", 9).desc(), F.col("dst").asc())
    return means.select("src", "dst", "mean_delay", F.row_number().over(w).cast("int").alias("rank"))


def route_trip_counts(edges: DataFrame) -> DataFrame:
    """Flights per directed route: edges with a non-null delay, zero delays included."""
    return edges.groupBy("src", "dst").agg(F.count("delay").alias("trips"))


def top_routes(trip_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed routes, ties by origin then destination."""
    order = [F.col("trips").desc(), F.col("src").asc(), F.col("dst").asc()]
    top = trip_counts.orderBy(*order).limit(k)
    return _numbered(top, order).select("rank", "src", "dst", "trips")


def delay_cause_breakdown(cleaned: DataFrame, carrier: str = CARRIER) -> DataFrame:
    """Minutes of delay by cause per carrier, with each cause's share of the carrier's cause minutes.

    One row per (carrier, cause).  The five cause columns are unpivoted and
    summed by (carrier, cause); the share divides by the carrier's total over
    the five causes (null when that total is 0).
    """
    causes = {
        "carrier": "CARRIER_DELAY",
        "weather": "WEATHER_DELAY",
        "nas": "NAS_DELAY",
        "security": "SECURITY_DELAY",
        "late_aircraft": "LATE_AIRCRAFT_DELAY",
    }
    records = F.array(*[F.struct(F.lit(k).alias("cause"), F.col(v).alias("m")) for k, v in causes.items()])
    sums = cleaned.select(carrier, F.inline(records)).groupBy(carrier, "cause").agg(F.sum("m").alias("minutes"))
    total = F.sum("minutes").over(Window.partitionBy(carrier))
    return sums.select(carrier, "cause", "minutes", F.when(total != 0, F.col("minutes") / total).alias("share"))


def origin_on_time_rate(current: DataFrame) -> DataFrame:
    """Per year, month and origin: flights, departures and the share departing less than 15 minutes late.

    Runs over current flight versions (all flights, not only cleaned ones, since
    on-time flights carry no cause minutes).  ``on_time_rate`` is null when no
    flight departed.
    """
    agg = current.groupBy("YEAR", "MONTH", "ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("DEP_DELAY").alias("departed"),
        F.count_if(F.col("DEP_DEL15") == 0).cast("bigint").alias("on_time"),
    )
    return agg.select("*", F.when(F.col("departed") > 0, F.col("on_time") / F.col("departed")).alias("on_time_rate"))


def carrier_on_time_trend(current: DataFrame, carrier: str = CARRIER) -> DataFrame:
    """Monthly on-time arrival rate per carrier and its change from the carrier's previous month.

    Runs over current flight versions.  ``arrived`` counts flights with a
    recorded ``ARR_DEL15``, ``on_time`` those with ``ARR_DEL15 = 0``;
    ``on_time_rate`` is null when nothing arrived, and ``rate_change`` compares
    with the carrier's previous month present in the data (null for its first).
    The window is partitioned by carrier and ordered by month, so each task
    holds one carrier's months, never flights.
    """
    monthly = current.groupBy("YEAR", "MONTH", carrier).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("ARR_DEL15").alias("arrived"),
        F.count_if(F.col("ARR_DEL15") == 0).cast("bigint").alias("on_time"),
    )
    rate = F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived"))
    with_rate = monthly.withColumn("on_time_rate", rate)
    previous = F.lag("on_time_rate").over(Window.partitionBy(carrier).orderBy("YEAR", "MONTH"))
    return with_rate.withColumn("rate_change", F.col("on_time_rate") - previous)


def route_on_time_rate(current: DataFrame) -> DataFrame:
    """Per year, month and directed route: flights, arrivals and the share arriving under 15 minutes late.

    Runs over current flight versions.  ``arrived`` counts flights with a
    recorded ``ARR_DEL15``; ``on_time_rate`` is null when nothing arrived.
    """
    agg = current.groupBy("YEAR", "MONTH", F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("ARR_DEL15").alias("arrived"),
        F.count_if(F.col("ARR_DEL15") == 0).cast("bigint").alias("on_time"),
    )
    return agg.select("*", F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived")).alias("on_time_rate"))
