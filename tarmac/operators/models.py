"""Delay regression: split, encode, fit, cross-validate, score and evaluate.

Models predict ``DEP_DELAY_NEW`` from the model table.  Everything distributed
is Spark ML: ``RFormula`` one-hot encodes the carrier (most frequent first, the
least frequent is the baseline) and assembles the vector; the regressors are
``LinearRegression`` (normal equations, so OLS and ridge are exact),
``DecisionTreeRegressor`` and ``RandomForestRegressor``; ``CrossValidator``
compares candidates on hash-assigned folds.  Metrics are plain aggregates over
scored rows, so they work for any model and any split.

Splits and folds come from a salted hash of the row's values rather than
``randomSplit``: the assignment does not depend on partitioning, row order or
which columns are selected later, so it repeats exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import LABEL, MODEL_COLUMNS

HASH_BUCKETS = 1_000_000


def _row_hash(columns: list[str], salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in columns]), F.lit(HASH_BUCKETS))


def train_test_split(df: DataFrame, seed: int = 24, train_fraction: float = 0.6,
                     columns: list[str] | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a salted hash of the row's values."""
    cols = columns or df.columns
    cut = int(round(train_fraction * HASH_BUCKETS))
    return df.withColumn("split", F.when(_row_hash(cols, seed) < cut, F.lit("train")).otherwise(F.lit("test")))


def assign_folds(df: DataFrame, folds: int = 3, seed: int = 24, columns: list[str] | None = None) -> DataFrame:
    """Add an int ``fold`` in ``[0, folds)`` from a hash salted differently from the split."""
    cols = columns or [c for c in df.columns if c != "split"]
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed * 7919 + 1), *cols), F.lit(folds)).cast("int"))


def formula(label: str = LABEL, columns: list[str] = MODEL_COLUMNS) -> RFormula:
    """``label ~ every other model column``, with an explicit term list.

    Naming the terms (instead of ``.``) keeps helper columns such as the split
    or the fold out of the features.  Unseen carriers and null predictors raise.
    """
    terms = " + ".join(c for c in columns if c != label)
    return RFormula(formula=f"{label} ~ {terms}", handleInvalid="error", featuresCol="features", labelCol="label")


def checked_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Replace the label by itself, raising on null so that no row is silently dropped."""
    checked = F.when(F.col(label).isNull(), F.raise_error(F.lit(f"null {label} in model input"))).otherwise(
        F.col(label)
    )
    return df.withColumn(label, checked)


def fit_encoder(df: DataFrame, label: str = LABEL, columns: list[str] = MODEL_COLUMNS) -> PipelineModel:
    """Fit the formula ``label ~ columns`` (carrier order, vector layout) on ``df``."""
    return Pipeline(stages=[formula(label, columns)]).fit(df)


def encode(encoder: PipelineModel, df: DataFrame, label: str = LABEL) -> DataFrame:
    """``label`` and ``features`` (a vector) plus the input columns."""
    return encoder.transform(checked_label(df, label))


def encoded_features(encoded: DataFrame) -> DataFrame:
    """Label and dense feature array, as a plain table."""
    return encoded.select(F.col("label").cast("double"), vector_to_array("features").alias("features"))


def feature_names(encoded: DataFrame, features: str = "features") -> list[str]:
    """Names of the vector's slots, from the ML attribute metadata RFormula attaches."""
    attrs = encoded.schema[features].metadata["ml_attr"]["attrs"]
    named = [a for group in attrs.values() for a in group]
    return [a["name"] for a in sorted(named, key=lambda a: a["idx"])]


@dataclass(frozen=True)
class Candidate:
    number: int
    family: str
    params: str

    def estimator(self, seed: int) -> object:
        if self.family == "linear":
            reg = float(self.params.split("=")[1])
            return LinearRegression(regParam=reg, elasticNetParam=0.0, solver="normal")
        if self.family == "decision_tree":
            return DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=seed)
        return RandomForestRegressor(numTrees=20, maxDepth=5, seed=seed)


# The four candidates the delay study compares, in grid order.
CANDIDATES: list[Candidate] = [
    Candidate(0, "linear", "regParam=0.01"),
    Candidate(1, "linear", "regParam=0.04"),
    Candidate(2, "decision_tree", "maxDepth=5,maxBins=32"),
    Candidate(3, "random_forest", "numTrees=20,maxDepth=5"),
]


def ols() -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal")


def coefficients(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """``term, coefficient`` rows of a fitted linear model, intercept first."""
    rows = [("intercept", float(model.intercept))] + [
        (n, float(c)) for n, c in zip(names, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def importances(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """``term, importance`` rows of a fitted tree ensemble."""
    values = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], "term string, importance double")


def cross_validate(encoded_train: DataFrame, folds: int = 3, seed: int = 24, parallelism: int = 4,
                   candidates: list[Candidate] = CANDIDATES):
    """Fit every candidate on each fold's complement and score R² on the held-out fold.

    One ``CrossValidator`` over a pipeline whose ``stages`` differ per grid
    entry, so the linear, tree and forest candidates share one fold layout
    (the ``fold`` column).  The winner (highest mean R², earliest on ties) is
    refitted on all rows.
    """
    pipeline = Pipeline(stages=[candidates[0].estimator(seed)])
    grid = [{pipeline.stages: [c.estimator(seed)]} for c in candidates]
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="r2", labelCol="label", predictionCol="prediction"),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
        seed=seed,
    )
    return cv.fit(encoded_train)


def leaderboard(spark: SparkSession, cv_model, candidates: list[Candidate] = CANDIDATES) -> DataFrame:
    """``candidate, family, params, mean_r2`` for each grid entry of a fitted cross-validation."""
    rows = [(c.number, c.family, c.params, float(m)) for c, m in zip(candidates, cv_model.avgMetrics)]
    return spark.createDataFrame(rows, "candidate int, family string, params string, mean_r2 double")


def best_and_worst(board: DataFrame) -> DataFrame:
    """Highest and lowest mean R² in one aggregate; ties go to the smaller candidate number."""
    entry = F.struct("candidate", "family", "mean_r2")
    agg = board.agg(
        F.max_by(entry, F.struct("mean_r2", (-F.col("candidate")).alias("c"))).alias("best"),
        F.min_by(entry, F.struct("mean_r2", F.col("candidate").alias("c"))).alias("worst"),
    )
    return agg.select(
        F.col("best.candidate").alias("best_candidate"),
        F.col("best.family").alias("best_family"),
        F.col("best.mean_r2").alias("best_mean_r2"),
        F.col("worst.candidate").alias("worst_candidate"),
        F.col("worst.family").alias("worst_family"),
        F.col("worst.mean_r2").alias("worst_mean_r2"),
    )


def score(model, encoded: DataFrame) -> DataFrame:
    """``label, prediction`` for every encoded row."""
    return model.transform(encoded).select(F.col("label").cast("double"), F.col("prediction").cast("double"))


def regression_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """Rows, RMSE and R² per group of scored rows; R² is null when the labels do not vary."""
    err = F.col("label") - F.col("prediction")
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("sse"),
        F.var_pop("label").alias("var"),
    )
    sst = F.col("var") * F.col("rows")
    return agg.select(
        *by,
        F.col("rows").cast("bigint"),
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


def prediction_density(scored: DataFrame, width: float = 10.0) -> DataFrame:
    """Scored rows per cell of an actual-versus-predicted grid of ``width`` minutes."""
    return scored.groupBy(
        F.floor(F.col("label") / width).cast("bigint").alias("label_bin"),
        F.floor(F.col("prediction") / width).cast("bigint").alias("prediction_bin"),
    ).agg(F.count(F.lit(1)).alias("points"))
