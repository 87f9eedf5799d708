"""Approximate aggregates with bounded per-group state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import CARRIER


def approx_distinct_routes(flights: DataFrame, carrier: str = CARRIER, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (ORIGIN, DEST) pairs per carrier.

    HyperLogLog++ with relative standard deviation ``rsd``: each group keeps a
    fixed-size register array (about 13 KB at 1%), merged across tasks, so the
    state does not grow with the data.  At ``rsd=0.01`` a 5% error is five
    standard deviations; small cardinalities are counted almost exactly.
    """
    return flights.groupBy(carrier).agg(
        F.approx_count_distinct(F.struct("ORIGIN", "DEST"), rsd).cast("double").alias("routes")
    )
