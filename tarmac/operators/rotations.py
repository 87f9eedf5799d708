"""Aircraft rotations: how lateness travels with an aircraft through its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 15


def late_aircraft_chains(flights: DataFrame) -> DataFrame:
    """Flights whose late-aircraft minutes follow their aircraft's late arrival at the origin.

    Rows that share ``FLIGHT_ID`` count once; flights without a tail number or
    an arrival delay take no part.  A chain goes on for as long as each flight
    follows the one just before it; ``first_flight_id`` is the flight that began
    it and ``position`` the number of flights since.  A window holds one
    aircraft's day, so no task gathers more than a few flights for a key.
    """
    known = flights.select(
        "FLIGHT_ID", "FL_DATE", "TAIL_NUM", "ORIGIN", "DEST", "SCHED_DEP_UTC",
        F.nanvl("ARR_DELAY", F.lit(None).cast("double")).alias("ARR_DELAY"),
        F.nanvl("LATE_AIRCRAFT_DELAY", F.lit(None).cast("double")).alias("LATE_AIRCRAFT_DELAY"),
    ).where("TAIL_NUM IS NOT NULL AND ARR_DELAY IS NOT NULL").dropDuplicates(["FLIGHT_ID"])
    day = Window.partitionBy("TAIL_NUM", "FL_DATE").orderBy("SCHED_DEP_UTC", "FLIGHT_ID")
    before = known.select(
        "*",
        F.row_number().over(day).alias("number"),
        F.lag("FLIGHT_ID").over(day).alias("previous_flight_id"),
        F.lag("ARR_DELAY").over(day).alias("inbound_delay"),
        F.lag("DEST").over(day).alias("inbound_dest"),
    )
    follows = (F.col("LATE_AIRCRAFT_DELAY") > 0) & (F.col("inbound_dest") == F.col("ORIGIN")) & (F.col("inbound_delay") >= LATE_MINUTES)
    start = F.when(~F.col("follows"), F.struct("FLIGHT_ID", "number"))
    chained = before.withColumn("follows", F.coalesce(follows, F.lit(False))).withColumn("start", F.last(start, ignorenulls=True).over(day))
    return chained.where("follows").select(
        "FLIGHT_ID", "FL_DATE", "TAIL_NUM", "ORIGIN", "LATE_AIRCRAFT_DELAY", "previous_flight_id", "inbound_delay",
        F.col("start.FLIGHT_ID").alias("first_flight_id"),
        (F.col("number") - F.col("start.number")).cast("int").alias("position"),
    )
