"""Checks of loaded flights against the report's field definitions and the reference lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import CAUSE_COLUMNS


def _clock(column: str) -> Column:
    """Local times run from 0001 to 2400 as hhmm."""
    return F.col(column).between(1, 2400) & (F.col(column) % 100 < 60)


def _late_flag(flag: str, delay: str) -> Column:
    return F.col(flag) == (F.col(delay) >= 15).cast("double")


def report_rules() -> dict[str, tuple[list[str], Column]]:
    """Each rule's columns, which must all have a value for it to apply, and what must then hold."""
    date = F.col("FL_DATE")
    calendar = {"YEAR": F.year(date), "MONTH": F.month(date), "DAY_OF_MONTH": F.dayofmonth(date), "DAY_OF_WEEK": F.weekday(date) + 1}
    fits = F.lit(True)
    for name, part in calendar.items():
        fits &= F.col(name) == part
    causes = sum((F.col(c) for c in CAUSE_COLUMNS), F.lit(0.0))
    return {
        "calendar": (["FL_DATE", *calendar], fits),
        "dep_time": (["DEP_TIME"], _clock("DEP_TIME")),
        "arr_time": (["ARR_TIME"], _clock("ARR_TIME")),
        "dep_floor": (["DEP_DELAY", "DEP_DELAY_NEW"], F.col("DEP_DELAY_NEW") == F.greatest("DEP_DELAY", F.lit(0.0))),
        "dep_flag": (["DEP_DELAY", "DEP_DEL15"], _late_flag("DEP_DEL15", "DEP_DELAY")),
        "arr_flag": (["ARR_DELAY", "ARR_DEL15"], _late_flag("ARR_DEL15", "ARR_DELAY")),
        "causes": (["ARR_DELAY", *CAUSE_COLUMNS], F.abs(causes - F.col("ARR_DELAY")) <= 0.01),
        "carrier": (["OP_UNIQUE_CARRIER"], F.col("_carrier").isNotNull()),
        "airports": (["ORIGIN", "DEST"], F.col("_origin").isNotNull() & F.col("_dest").isNotNull()),
    }


def checked_flights(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """``flights`` with ``checks``: per rule null if it does not apply, else whether the row keeps it."""
    rows = flights
    for column, codes, name in (
        ("OP_UNIQUE_CARRIER", carriers.select("carrier_code"), "_carrier"),
        ("ORIGIN", airports.select("iata"), "_origin"),
        ("DEST", airports.select("iata"), "_dest"),
    ):
        rows = rows.join(codes.distinct().toDF(name), F.col(column) == F.col(name), "left")
    kinds = dict(flights.dtypes)

    def has_value(column: str) -> Column:
        there = F.col(column).isNotNull()
        return there & ~F.isnan(column) if kinds[column] == "double" else there

    checks = []
    for rule, (columns, holds) in report_rules().items():
        applies = F.lit(True)
        for column in columns:
            applies &= has_value(column)
        checks.append(F.when(applies, holds).alias(rule))
    return rows.select(*flights.columns, F.struct(*checks).alias("checks"))


def rule_counts(checked: DataFrame) -> DataFrame:
    """Per source file and rule, the rows it applies to and those that break it."""
    rules = list(report_rules())
    counts = [F.struct(F.lit(r).alias("rule"), F.count(f"checks.{r}").alias("checked"), F.count_if(~F.col(f"checks.{r}")).alias("failed")) for r in rules]
    return checked.groupBy("source_file").agg(F.array(*counts).alias("counts")).select("source_file", F.inline("counts"))


def failing_rows(checked: DataFrame) -> DataFrame:
    """The rows that break a rule, with the names of those rules in ``broken_rules``."""
    broken = F.array_compact(F.array(*[F.when(~F.col(f"checks.{r}"), F.lit(r)) for r in report_rules()]))
    return checked.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0).drop("checks")
