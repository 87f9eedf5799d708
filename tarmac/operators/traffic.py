"""Flights in time: aircraft in the air, changes between flights, and trips by timetable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
MINUTE = 60_000_000


def without_nan(name: str) -> Column:
    """The column with NaN as null."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def moment(scheduled: str, delay: Column | None = None) -> Column:
    """Microseconds of a scheduled time, ``delay`` minutes later."""
    at = F.unix_micros(F.col(scheduled).cast("timestamp"))
    return at if delay is None else at + F.round(delay * MINUTE).cast("bigint")


def hourly_air_traffic(flights: DataFrame) -> DataFrame:
    """Per clock hour: the most flights in the air at once, when that was, take-offs and their NAS delay.

    A flight is dealt to every hour it is in the air for, so hours are counted
    apart from each other and no task sorts more than one hour's moments.
    """
    flown = flights.select(
        "FLIGHT_ID",
        moment("SCHED_DEP_UTC", without_nan("DEP_DELAY")).alias("up"),
        moment("SCHED_ARR_UTC", without_nan("ARR_DELAY")).alias("down"),
        F.coalesce(without_nan("NAS_DELAY"), F.lit(0.0)).alias("nas"),
    ).where("up < down").dropDuplicates(["FLIGHT_ID"])
    hours = F.sequence(F.expr(f"floor(up / {HOUR})"), F.expr(f"floor((down - 1) / {HOUR})"))
    parts = flown.select("*", F.explode(hours).alias("number")).withColumn("starts", F.col("number") * HOUR)
    takes_off = F.col("up") >= F.col("starts")
    begin = F.struct(F.greatest("up", "starts").alias("at"), F.lit(1).alias("change"), takes_off.cast("int").alias("takes_off"), F.when(takes_off, F.col("nas")).otherwise(0.0).alias("nas"))
    end = F.struct(F.col("down").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("takes_off"), F.lit(0.0).alias("nas"))
    events = parts.select("starts", F.inline(F.when(F.col("down") < F.col("starts") + HOUR, F.array(begin, end)).otherwise(F.array(begin))))
    moments = events.groupBy("starts", "at").agg(F.sum("change").alias("change"), F.sum("takes_off").alias("takes_off"), F.sum("nas").alias("nas"))
    in_air = F.sum("change").over(Window.partitionBy("starts").orderBy("at"))
    return moments.withColumn("in_air", in_air).groupBy("starts").agg(
        F.max("in_air").alias("peak"), F.max(F.struct("in_air", -F.col("at"))).alias("top"), F.sum("takes_off").alias("departures"), F.sum("nas").alias("nas_delay")
    ).select(F.timestamp_micros("starts").alias("hour"), "peak", F.timestamp_micros(-F.col("top.col2")).alias("peak_at"), "departures", "nas_delay")


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 240, needed: int = 30) -> DataFrame:
    """Per airport: changes between flights that the timetable offers, and whether delays let them be made.

    The second flight leaves ``shortest`` to ``longest`` minutes after the first
    arrives, for another airport than the first came from and with another
    aircraft.  It is missed if fewer than ``needed`` minutes are left.  Flights
    are joined by airport and stretch of time, so a busy airport is spread over
    its days and hours.
    """
    known = flights.select(
        "FLIGHT_ID", "TAIL_NUM", "ORIGIN", "DEST", moment("SCHED_DEP_UTC").alias("dep"), moment("SCHED_ARR_UTC").alias("arr"),
        moment("SCHED_DEP_UTC", without_nan("DEP_DELAY")).alias("left"), moment("SCHED_ARR_UTC", without_nan("ARR_DELAY")).alias("came"),
    ).dropDuplicates(["FLIGHT_ID"])
    stretch = max(longest - shortest, 1) * MINUTE
    opens = F.floor((F.col("arr") + shortest * MINUTE) / stretch)
    first = known.select(F.col("DEST").alias("airport"), F.explode(F.array(opens, opens + 1)).alias("stretch"), F.struct("FLIGHT_ID", "TAIL_NUM", "ORIGIN", "arr", "came").alias("a"))
    second = known.select(F.col("ORIGIN").alias("airport"), F.floor(F.col("dep") / stretch).alias("stretch"), F.struct("FLIGHT_ID", "TAIL_NUM", "DEST", "dep", "left").alias("b"))
    changes = first.join(second, ["airport", "stretch"]).where(
        (F.col("b.dep") - F.col("a.arr")).between(shortest * MINUTE, longest * MINUTE)
        & (F.col("a.FLIGHT_ID") != F.col("b.FLIGHT_ID"))
        & (F.col("b.DEST") != F.col("a.ORIGIN"))
        & F.coalesce(F.col("a.TAIL_NUM") != F.col("b.TAIL_NUM"), F.lit(True))
    )
    cancelled = F.col("b.left").isNull()
    missed = ~cancelled & F.coalesce(F.col("b.left") - F.col("a.came") < needed * MINUTE, F.lit(True))
    return changes.groupBy("airport").agg(
        F.count("*").alias("connections"), F.count_if(~cancelled & ~missed).alias("made"), F.count_if(missed).alias("missed"), F.count_if(cancelled).alias("cancelled")
    )


def earliest_arrivals(flights: DataFrame, change_minutes: int = 45) -> DataFrame:
    """Per day and pair of airports: the earliest arrival by timetable, and the fewest flights that reach it.

    A trip stays within its day, so the timetable is shuffled once, by day, and
    each day is searched apart from the others.
    """
    times = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("SCHED_DEP_UTC", "SCHED_ARR_UTC")]
    legs = flights.select("FL_DATE", "ORIGIN", "DEST", times[0].alias("dep"), times[1].alias("arr")).dropna()

    def search(day: pa.Table) -> pa.Table:
        ends = pa.chunked_array([*day["ORIGIN"].chunks, *day["DEST"].chunks]).combine_chunks().dictionary_encode()
        places = ends.indices.to_numpy()
        src, dst, arrival, number = earliest_trips(
            places[: len(day)], places[len(day) :], day["dep"].to_numpy(), day["arr"].to_numpy(), len(ends.dictionary), change_minutes * MINUTE
        )
        return pa.table({
            "FL_DATE": pa.repeat(day["FL_DATE"][0], len(src)), "src": ends.dictionary.take(pa.array(src)), "dst": ends.dictionary.take(pa.array(dst)),
            "arrival": pa.array(arrival), "flights": pa.array(number, pa.int32()),
        })

    found = legs.groupBy("FL_DATE").applyInArrow(search, "FL_DATE date, src string, dst string, arrival bigint, flights int")
    return found.withColumn("arrival", F.timestamp_micros("arrival").cast(flights.schema["SCHED_ARR_UTC"].dataType))


def earliest_trips(origin: np.ndarray, dest: np.ndarray, dep: np.ndarray, arr: np.ndarray, airports: int, change: int, block: int = 512) -> tuple[np.ndarray, ...]:
    """Start, end, earliest arrival and fewest flights of the trips that a timetable allows.

    ``at[a, k, s]`` is the earliest arrival at airport ``a`` from start ``s`` with
    at most ``k`` flights.  Flights are taken in the order they leave, so one pass
    knows every trip that can reach a flight before it leaves.  Only flights that
    arrive early enough to be changed from at their own departure, as in a faulty
    timetable, call for more passes.  Starts are searched ``block`` at a time.
    """
    order = np.argsort(dep, kind="stable")
    legs = list(zip(origin[order].tolist(), dest[order].tolist(), (dep[order] - change).tolist(), arr[order].tolist()))
    one_pass = bool((arr + change > dep).all())
    never, always = np.iinfo(np.int64).max, np.iinfo(np.int64).min
    parts = []
    for first in range(0, airports, block):
        starts = np.arange(first, min(first + block, airports))
        most = 4
        while True:
            at = np.full((airports, most + 1, len(starts)), never)
            at[starts, :, starts - first] = always
            settled = False
            while not settled:
                before = None if one_pass else at.copy()
                for a, b, ready, arrival in legs:
                    np.minimum(at[b, 1:], arrival, out=at[b, 1:], where=at[a, :-1] <= ready)
                settled = one_pass or np.array_equal(before, at)
            if np.array_equal(at[:, -1], at[:, -2]):  # one more flight helps no trip
                break
            most *= 2
        best = at[:, -1]
        dst, src = np.nonzero((best != never) & (best != always))
        parts.append((src + first, dst, best[dst, src], (at[dst, :, src] > best[dst, src][:, None]).sum(axis=1)))
    return tuple(np.concatenate(column) for column in zip(*parts))
