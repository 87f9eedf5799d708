"""Backtest of departure delay predictions that use only what is known before departure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import CARRIER, LABEL

NUMBERS = ["DAY_OF_MONTH", "DAY_OF_WEEK", "DISTANCE"]
_TERMS = ["1.0D", *[f"CAST({c} AS DOUBLE)" for c in NUMBERS], LABEL]
_MODEL = f"to_year int, to_month int, to_carrier string, base double, {', '.join(f'slope_{c} double' for c in NUMBERS)}, mean double"


def monthly_models(flights: DataFrame) -> DataFrame:
    """For every month but the first, a least-squares fit on all earlier months, one row per carrier.

    The fit needs only sums of products, so one aggregate per month and carrier
    is all that leaves the cluster: its size follows the calendar and the
    carrier list, not the flights.  Carriers that a month's fit has not seen get
    the mean delay of the earlier months and no slopes.
    """
    size = len(_TERMS)
    products = [F.sum(F.expr(f"{_TERMS[i]} * {_TERMS[j]}")) for i in range(size) for j in range(i, size)]
    sums = flights.groupBy("YEAR", "MONTH", CARRIER).agg(F.array(*products).alias("sums")).collect()
    carriers = sorted({r[CARRIER] for r in sums})
    months: dict[tuple[int, int], np.ndarray] = {}
    for row in sums:
        moments = months.setdefault((row["YEAR"], row["MONTH"]), np.zeros((len(carriers), size, size)))
        moments[carriers.index(row[CARRIER])][np.triu_indices(size)] = row["sums"]
    rows, earlier = [], np.zeros((len(carriers), size, size))
    for month in sorted(months):
        count = earlier[:, 0, 0]
        if count.any():
            mean = earlier[:, 0, -1].sum() / count.sum()
            seen = count > 0
            # Taking each carrier's own means away leaves the slopes, the same for all carriers.
            averages = earlier[seen, 0, 1:] / count[seen, None]
            within = (np.triu(earlier[seen, 1:, 1:]) - np.triu(np.einsum("c,ci,cj->cij", count[seen], averages, averages))).sum(axis=0)
            within = within + np.triu(within, 1).T
            slopes = np.linalg.pinv(within[:-1, :-1], rcond=1e-12, hermitian=True) @ within[:-1, -1]
            bases = np.full(len(carriers), mean)
            bases[seen] = averages[:, -1] - averages[:, :-1] @ slopes
            for i, carrier in enumerate(carriers):
                rows.append((*month, carrier, float(bases[i]), *(float(s) if seen[i] else 0.0 for s in slopes), float(mean)))
        earlier = earlier + months[month]
    return flights.sparkSession.createDataFrame(rows, _MODEL)


def predictions(flights: DataFrame, models: DataFrame) -> DataFrame:
    """``flights`` of the months that have a model, with ``prediction`` and the ``baseline`` mean."""
    same = (F.col("YEAR") == F.col("to_year")) & (F.col("MONTH") == F.col("to_month")) & (F.col(CARRIER) == F.col("to_carrier"))
    predicted = F.col("base")
    for column in NUMBERS:
        predicted += F.col(column) * F.col(f"slope_{column}")
    return flights.join(models, same).select(*flights.columns, predicted.alias("prediction"), F.col("mean").alias("baseline"))


def monthly_errors(predicted: DataFrame) -> DataFrame:
    """Per month, the flights predicted and the root mean squared errors of model and baseline."""

    def rmse(column: str):
        return F.sqrt(F.avg((F.col(LABEL) - F.col(column)) * (F.col(LABEL) - F.col(column))))

    return predicted.groupBy("YEAR", "MONTH").agg(F.count("*").alias("flights"), rmse("prediction").alias("rmse"), rmse("baseline").alias("baseline_rmse"))
