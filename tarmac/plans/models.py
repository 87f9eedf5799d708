"""Delay-model queries and the model-selection and batch-scoring jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, models, versions
from tarmac.plans.common import CLEAN_PREDICATE_SQL, cleaned
from tarmac.schema import FLIGHT_KEY, MODEL_COLUMNS
from tarmac.session import job_dir, kept_output, latest_run, run_dir
from tarmac.sources.partition_log import PartitionLog
from tarmac.sources.tables import read_flights

SEED = 24
REG_PARAMS = (0.01, 0.04)


ROWS_PER_PARTITION = 250_000
LEAST_PARTITIONS = 8


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table in a layout that depends on its rows alone, so that fits repeat on any cluster.

    A forest draws its samples by partition and by place in it.  The number of
    partitions therefore follows from the number of rows, and rows are dealt
    and sorted by their values.
    """
    rows = cleaning.model_table(cleaned(spark, tables_dir))
    parts = max(LEAST_PARTITIONS, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(parts, *MODEL_COLUMNS).sortWithinPartitions(*MODEL_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return models.train_test_split(cleaning.model_table(cleaned(spark, tables_dir)), seed)


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleaning.model_table(cleaned(spark, tables_dir))
    return models.encoded_features(models.encode(models.fit_encoder(rows), rows))


# Carrier order: most rows first, ties by code; the last carrier is the baseline without an indicator.
FORMULA_FEATURES_SQL = f"""
WITH m AS (SELECT * FROM ontime WHERE {CLEAN_PREDICATE_SQL}),
k AS (SELECT list(OP_UNIQUE_CARRIER ORDER BY n DESC, OP_UNIQUE_CARRIER) AS codes
      FROM (SELECT OP_UNIQUE_CARRIER, count(*) AS n FROM m GROUP BY 1))
SELECT DEP_DELAY_NEW AS label,
       list_concat([DAY_OF_MONTH::DOUBLE, DAY_OF_WEEK::DOUBLE],
                   list_transform(k.codes[1:len(k.codes) - 1],
                                  lambda c: CASE WHEN c = OP_UNIQUE_CARRIER THEN 1.0 ELSE 0.0 END::DOUBLE),
                   [AIR_TIME, DISTANCE, CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY,
                    LATE_AIRCRAFT_DELAY]) AS features
FROM m, k
"""


def _fit_linear(spark: SparkSession, rows: DataFrame, reg: float) -> DataFrame:
    encoder = models.fit_encoder(rows)
    encoded = models.encode(encoder, rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        est = models.ols() if reg == 0 else models.CANDIDATES[0].estimator(SEED).setRegParam(reg)
        fitted = est.fit(encoded)
        return models.coefficients(spark, fitted, models.feature_names(encoded)), PipelineModel(
            stages=encoder.stages + [fitted]
        )
    finally:
        encoded.unpersist()


def linear_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS coefficients over the whole model table; the fitted pipeline is saved with its encoding."""
    coefs, pipeline = _fit_linear(spark, _model_rows(spark, tables_dir), 0.0)
    pipeline.save(f"{run_dir(spark, 'linear_delay_model', tables_dir)}/model")
    return coefs


def ridge_delay_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [_fit_linear(spark, rows, reg)[0].select(F.lit(reg).alias("reg_param"), "term", "coefficient") for reg in REG_PARAMS]
    finally:
        rows.unpersist()
    return reduce(DataFrame.unionByName, fits)


def _fit_tree(spark: SparkSession, tables_dir: str, candidate: models.Candidate) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    encoder = models.fit_encoder(rows)
    encoded = models.encode(encoder, rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = candidate.estimator(SEED).fit(encoded)
        return models.importances(spark, fitted, models.feature_names(encoded))
    finally:
        encoded.unpersist()


def decision_tree_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of a regression tree (depth 5, 32 bins, variance impurity)."""
    return _fit_tree(spark, tables_dir, models.CANDIDATES[2])


def random_forest_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of a 20-tree random forest of depth 5."""
    return _fit_tree(spark, tables_dir, models.CANDIDATES[3])


@dataclass
class Selection:
    encoder: PipelineModel
    train: DataFrame
    test: DataFrame
    cv_model: object
    board: DataFrame

    @property
    def winner(self) -> PipelineModel:
        return PipelineModel(stages=self.encoder.stages + self.cv_model.bestModel.stages)


@contextmanager
def selected_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> Iterator[Selection]:
    """Split, encode on the training part, cross-validate the four candidates and refit the winner.

    The encoded training part stays cached inside the ``with`` block only.
    """
    split = models.train_test_split(_model_rows(spark, tables_dir), seed, columns=MODEL_COLUMNS)
    train_rows = split.where(F.col("split") == "train").drop("split")
    test_rows = split.where(F.col("split") == "test").drop("split")
    encoder = models.fit_encoder(train_rows)
    train = models.encode(encoder, models.assign_folds(train_rows, 3, seed, MODEL_COLUMNS))
    train = train.select("label", "features", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    test = models.encode(encoder, test_rows).select("label", "features")
    try:
        cv_model = models.cross_validate(train, folds=3, seed=seed)
        yield Selection(encoder, train, test, cv_model, models.leaderboard(spark, cv_model))
    finally:
        train.unpersist()


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    with selected_model(spark, tables_dir) as sel:
        return sel.board


def best_worst_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    with selected_model(spark, tables_dir) as sel:
        return models.best_and_worst(sel.board)


def _scored_test(sel: Selection) -> DataFrame:
    return models.score(sel.cv_model.bestModel, sel.test)


def score_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the winner refitted on the training part; predictions are written."""
    out = f"{run_dir(spark, 'score_flights', tables_dir)}/predictions"
    with selected_model(spark, tables_dir) as sel:
        _scored_test(sel).write.parquet(out)
    return spark.read.parquet(out)


def _metrics(sel: Selection) -> DataFrame:
    baseline = models.ols().fit(sel.train)
    winner = sel.cv_model.bestModel
    parts = [
        models.score(model, data).select(F.lit(name).alias("model"), F.lit(part).alias("split"), "label", "prediction")
        for name, model in [("baseline", baseline), ("winner", winner)]
        for part, data in [("train", sel.train), ("test", sel.test)]
    ]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return models.regression_metrics(scored, ["model", "split"])


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the baseline and the winner on both parts, written while the training part is cached."""
    with selected_model(spark, tables_dir) as sel:
        return kept_output(_metrics(sel), "regression_metrics", tables_dir, "metrics")


def prediction_density(spark: SparkSession, tables_dir: str, width: float = 10.0) -> DataFrame:
    with selected_model(spark, tables_dir) as sel:
        return models.prediction_density(_scored_test(sel), width)


def delay_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model job: clean, split, cross-validate, refit the best, score the test part and report.

    Writes a new run folder: the leaderboard, the test predictions, the
    metrics of the OLS baseline and the winner, and last the winning pipeline
    (encoder and model) under ``model``; a run is complete once its model is
    saved.  Seeds are fixed, so reruns repeat.
    """
    out = run_dir(spark, "delay_model_selection", tables_dir)
    with selected_model(spark, tables_dir) as sel:
        best = int(max(range(len(sel.cv_model.avgMetrics)), key=lambda i: (sel.cv_model.avgMetrics[i], -i)))
        board = sel.board.withColumn("chosen", F.col("candidate") == best)
        board.write.parquet(f"{out}/leaderboard")
        _scored_test(sel).write.parquet(f"{out}/predictions")
        _metrics(sel).write.parquet(f"{out}/metrics")
        sel.winner.save(f"{out}/model")
    return spark.read.parquet(f"{out}/leaderboard").orderBy("candidate")


MODEL_SAVED = "model/metadata/_SUCCESS"


def saved_model_path(spark: SparkSession, tables_dir: str) -> str | None:
    """The winning pipeline of the newest complete model-selection run, if any."""
    run = latest_run(spark, "delay_model_selection", tables_dir, MODEL_SAVED)
    return None if run is None else f"{run}/model"


def score_month(spark: SparkSession, flights: DataFrame, model: PipelineModel, year: int, month: int,
                out_dir: str) -> DataFrame:
    """Score the current cleaned flights of one month with a saved pipeline and replace that month's output.

    All versions of a flight share its date, so the month filter is applied
    before picking the latest version.  The predictions table is partitioned
    by YEAR and MONTH and replaced month by month through a commit log: a run
    writes its month as a new run and commits it last, so a rerun after a stop
    replaces the month and never adds to it.
    """
    month_rows = flights.where((F.col("YEAR") == year) & (F.col("MONTH") == month))
    current = cleaning.clean_flights(versions.latest_versions(month_rows))
    features = cleaning.model_table(current).drop("OP_UNIQUE_CARRIER")
    shaped = current.select(*FLIGHT_KEY, "YEAR", "MONTH", *[F.col(c).cast("double") if c.startswith("DAY_OF")
                                                              else F.col(c) for c in features.columns])
    scored = model.transform(models.checked_label(shaped))
    result = scored.select(
        *FLIGHT_KEY,
        F.col("label").cast("double"),
        F.col("prediction").cast("double"),
        F.lit(year).alias("YEAR"),
        F.lit(month).alias("MONTH"),
    )
    log = PartitionLog(spark, out_dir, ["YEAR", "MONTH"])
    run = f"r{uuid.uuid4().hex}"
    written = log.write(result, run)
    this_month = spark.createDataFrame([(year, month)], "YEAR int, MONTH int")
    log.commit(run, log.next_seq(), this_month)
    current = log.read()
    return (written if current is None else current).where((F.col("YEAR") == year) & (F.col("MONTH") == month)).select(
        *FLIGHT_KEY, "label", "prediction"
    )


def score_loaded_flights(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Batch scoring run: load the saved winning model (training it first if none is saved) and score a month."""
    path = saved_model_path(spark, tables_dir)
    if path is None:  # no saved model yet: run the selection job once
        delay_model_selection(spark, tables_dir)
        path = saved_model_path(spark, tables_dir)
    model = PipelineModel.load(path)
    out = f"{job_dir(spark, 'score_loaded_flights', tables_dir)}/predictions"
    return score_month(spark, read_flights(spark, tables_dir), model, year, month, out)
