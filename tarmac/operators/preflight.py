"""What is known about a flight's aircraft, airport and carrier some time before it leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.traffic import MINUTE, moment, without_nan
from tarmac.session import ensure_checkpoint_dir

DAY = 1440 * MINUTE


def preflight_features(flights: DataFrame, minutes_ahead: int = 120) -> DataFrame:
    """Per flight: its departure delay, and what the day up to ``minutes_ahead`` before its schedule tells.

    ``aircraft_delay`` is the delay of its aircraft's latest arrival,
    ``origin_departures`` and ``origin_delay`` count and average the departures
    from its airport, ``carrier_delay`` averages those of its carrier.  Only other
    flights count, at the moment they really left or arrived, so nothing that
    happens later leaks into a feature.  Without any the count is 0 and the delays
    are null.  Rows that agree on FLIGHT_ID count once.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    known = flights.select(
        "FLIGHT_ID", "SCHED_DEP_UTC", "TAIL_NUM", "ORIGIN", "OP_UNIQUE_CARRIER", without_nan("DEP_DELAY").alias("DEP_DELAY"), without_nan("ARR_DELAY").alias("ARR_DELAY"),
        (moment("SCHED_DEP_UTC") - minutes_ahead * MINUTE).alias("cutoff"),
        moment("SCHED_DEP_UTC", without_nan("DEP_DELAY")).alias("left"), moment("SCHED_ARR_UTC", without_nan("ARR_DELAY")).alias("came"),
    ).dropDuplicates(["FLIGHT_ID"]).checkpoint()
    found = _with_recent_departures(_with_aircraft_delay(known), known, "ORIGIN", "origin")
    found = _with_recent_departures(found, known, "OP_UNIQUE_CARRIER", "carrier")
    return found.select("FLIGHT_ID", "SCHED_DEP_UTC", "DEP_DELAY", "aircraft_delay", "origin_departures", "origin_delay", "carrier_delay")


def _with_aircraft_delay(known: DataFrame) -> DataFrame:
    """Adds the delay of the aircraft's latest arrival in the day before the cutoff.

    Flights meet the arrivals of their own aircraft on two calendar days, a handful each.
    """
    day = F.floor(F.col("came") / DAY)
    arrivals = known.where("TAIL_NUM IS NOT NULL AND came IS NOT NULL").select(
        F.col("TAIL_NUM").alias("aircraft"), F.explode(F.array(day, day + 1)).alias("day"), F.struct("came", "FLIGHT_ID", "ARR_DELAY").alias("arrival")
    )
    since = F.col("cutoff") - F.col("arrival.came")
    recent = (
        (F.col("TAIL_NUM") == F.col("aircraft")) & (F.floor(F.col("cutoff") / DAY) == F.col("day"))
        & (since >= 0) & (since < DAY) & (F.col("arrival.FLIGHT_ID") != F.col("FLIGHT_ID"))
    )
    latest = known.join(arrivals, recent).groupBy("FLIGHT_ID").agg(F.max("arrival").alias("latest"))
    return known.join(latest, "FLIGHT_ID", "left").withColumn("aircraft_delay", F.col("latest.ARR_DELAY")).drop("latest")


def _with_recent_departures(flights: DataFrame, known: DataFrame, key: str, name: str) -> DataFrame:
    """Adds number and mean delay of the other departures with the same ``key`` in the day before the cutoff.

    One running total per key and calendar day answers all flights whose cutoff
    falls on that day: it starts with the departures of the day before, takes each
    of them away 24 hours after it left, and adds the day's own.  No flight is
    compared with another, and a busy airport or carrier is spread over its days.
    """
    left = known.where(f"{key} IS NOT NULL AND left IS NOT NULL")
    day = F.floor(F.col("left") / DAY)
    changes = left.select(
        key,
        F.inline(F.array(*[
            F.struct(on.alias("day"), at.alias("at"), F.lit(sign).alias("one"), (F.col("DEP_DELAY") * sign).alias("minutes"))
            for on, at, sign in [(day, F.col("left"), 1), (day + 1, (day + 1) * DAY - 1, 1), (day + 1, F.col("left") + DAY, -1)]
        ])),
    ).groupBy(key, "day", "at").agg(F.sum("one").alias("one"), F.sum("minutes").alias("minutes"))
    asked = flights.withColumns({"day": F.floor(F.col("cutoff") / DAY), "at": F.col("cutoff"), "asks": F.lit(True)})
    so_far = Window.partitionBy(key, "day").orderBy("at")
    own = (F.col(key).isNotNull() & (F.col("left") <= F.col("cutoff")) & (F.col("left") > F.col("cutoff") - DAY))
    own = F.coalesce(own, F.lit(False))
    totals = asked.unionByName(changes, allowMissingColumns=True).withColumns({
        "number": F.coalesce(F.sum("one").over(so_far), F.lit(0)), "total": F.coalesce(F.sum("minutes").over(so_far), F.lit(0.0)),
    }).where("asks")
    count = F.col("number") - own.cast("int")
    total = F.col("total") - F.when(own, F.col("DEP_DELAY")).otherwise(0.0)
    return totals.select(*flights.columns, count.alias(f"{name}_departures"), F.when(count > 0, total / count).alias(f"{name}_delay"))
