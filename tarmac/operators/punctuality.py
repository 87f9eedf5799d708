"""Punctuality tables: delays with every subtotal, and monthly figures as they stood after each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_KEY

LATE_MINUTES = 15


def delay_dashboard(flights: DataFrame) -> DataFrame:
    """Departure delays by month, carrier and origin, with all subtotals and the grand total.

    Flights are first counted by route and delay, which leaves few rows for the
    eight groupings to repeat.  Delays are whole minutes, so the exact median of
    a group comes from a short list of values with their numbers.
    """
    delay = F.when((F.col("DEP_DELAY_NEW") > 0) & ~F.isnan("DEP_DELAY_NEW"), F.col("DEP_DELAY_NEW"))
    counted = flights.groupBy("YEAR", "MONTH", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST", delay.alias("delay")).agg(F.count("*").alias("n")).withColumn("route", F.struct("ORIGIN", "DEST"))
    sets = [[*month, *carrier, *origin] for month in (["YEAR", "MONTH"], []) for carrier in (["OP_UNIQUE_CARRIER"], []) for origin in (["ORIGIN"], [])]
    columns = [F.col(c) for c in ("YEAR", "MONTH", "OP_UNIQUE_CARRIER", "ORIGIN")]
    grouped = counted.groupingSets([[F.col(c) for c in own] for own in sets], *columns)
    delayed = F.sum(F.when(F.col("delay").isNotNull(), F.col("n")))
    return grouped.agg(
        F.sum("n").alias("flights"),
        F.count_distinct("route").alias("routes"),
        F.coalesce(delayed, F.lit(0)).cast("bigint").alias("delayed"),
        (F.sum(F.col("delay") * F.col("n")) / delayed).alias("mean_delay"),
        F.expr("percentile(delay, 0.5, n)").alias("median_delay"),
    )


def restated_punctuality(flights: DataFrame) -> DataFrame:
    """Per month and delivery: flights, arrivals and late arrivals as known after that delivery.

    A version of a flight replaces the one before it from its delivery on.  Each
    delivery is therefore summed up as what it adds and takes back, and only
    these sums, one per month and delivery, are then added up in order of time.
    """
    arrival = F.nanvl("ARR_DELAY", F.lit(None).cast("double"))
    versions = flights.select(*FLIGHT_KEY, "loaded_at", arrival.isNotNull().cast("int").alias("arrived"), F.coalesce(arrival >= LATE_MINUTES, F.lit(False)).cast("int").alias("late"))
    versions = versions.dropDuplicates([*FLIGHT_KEY, "loaded_at"])
    flight = Window.partitionBy(*FLIGHT_KEY).orderBy("loaded_at")
    changes = versions.select(
        F.trunc("FL_DATE", "month").alias("month"),
        "loaded_at",
        F.lag("late").over(flight).isNotNull().cast("int").alias("revised"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(flight), F.lit(0))).alias(c) for c in ("arrived", "late")],
    )
    deliveries = changes.groupBy("month", "loaded_at").agg(F.sum(1 - F.col("revised")).alias("flights"), *[F.sum(c).alias(c) for c in ("arrived", "late", "revised")])
    so_far = Window.partitionBy("month").orderBy("loaded_at")
    known = deliveries.select("month", "loaded_at", *[F.sum(c).over(so_far).alias(c) for c in ("flights", "arrived", "late")], "revised")
    share = F.when(F.col("arrived") > 0, F.col("late") / F.col("arrived"))
    return known.select("month", "loaded_at", "flights", "arrived", "late", share.alias("late_share"), "revised")


def recommended_services(flights: DataFrame, min_flights: int = 1) -> DataFrame:
    """Airlines and airports for each journey between two city markets and quarter of the day, least delayed first.

    The quarter is that of the scheduled departure on a 24-hour clock, worked out from
    the actual one.  Early arrivals count as on time.  Services with fewer than
    ``min_flights`` flights get no rank.  Flights are summed up by service before
    the ranking, which then sorts a journey's few services.
    """
    clock = "DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60"
    flown = flights.where(f"DEP_DELAY IS NOT NULL AND NOT isnan(DEP_DELAY) AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY) AND {clock}")
    scheduled = F.expr("pmod(DEP_TIME div 100 * 60 + DEP_TIME % 100 - DEP_DELAY, 1440)")
    journey = ["ORIGIN_CITY_MARKET_ID", "DEST_CITY_MARKET_ID", "part_of_day"]
    services = flown.withColumn("part_of_day", F.floor(scheduled / 360).cast("int")).groupBy(*journey, "OP_UNIQUE_CARRIER", "ORIGIN", "DEST").agg(
        F.count("*").alias("flights"), F.avg(F.greatest("ARR_DELAY", F.lit(0.0))).alias("mean_delay")
    )
    enough = F.col("flights") >= min_flights
    place = F.row_number().over(Window.partitionBy(*journey, enough).orderBy("mean_delay", F.desc("flights"), "OP_UNIQUE_CARRIER", "ORIGIN", "DEST"))
    return services.withColumn("rank", F.when(enough, place))
