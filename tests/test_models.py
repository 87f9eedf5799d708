"""Delay models: splits, encoding, closed forms, cross-validation, scoring and metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning, models
from tarmac.plans import models as model_plans
from tarmac.plans.common import cleaned
from tests.conftest import assert_matches_sql


@pytest.fixture(scope="module")
def model_rows(spark, small_dir):
    return cleaning.model_table(cleaned(spark, small_dir)).persist()


def test_formula_features_match_sql(spark, small_dir):
    assert_matches_sql(model_plans.formula_features(spark, small_dir), small_dir, model_plans.FORMULA_FEATURES_SQL)


def test_split_is_complete_disjoint_and_stable(spark, model_rows, medium_dir):
    a = models.train_test_split(model_rows).groupBy(*model_rows.columns, "split").count()
    b = models.train_test_split(model_rows.repartition(7).select(*reversed(model_rows.columns)), columns=model_rows.columns)
    b = b.groupBy(*model_rows.columns, "split").count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0
    assert a.groupBy(*model_rows.columns).agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    assert a.agg(F.sum("count")).first()[0] == model_rows.count()
    medium = models.train_test_split(cleaning.model_table(cleaned(spark, medium_dir)))
    share = medium.where("split = 'train'").count() / medium.count()
    assert 0.57 < share < 0.63


def _xy(encoded):
    rows = models.encoded_features(encoded).collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def test_ols_matches_least_squares(spark, model_rows):
    encoder = models.fit_encoder(model_rows)
    encoded = models.encode(encoder, model_rows)
    fitted = models.ols().fit(encoded)
    x, y = _xy(encoded)
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = np.concatenate([[fitted.intercept], fitted.coefficients.toArray()])
    assert np.allclose(design @ got, design @ beta, atol=1e-6)
    names = models.feature_names(encoded)
    assert names[:2] == ["DAY_OF_MONTH", "DAY_OF_WEEK"] and names[-1] == "LATE_AIRCRAFT_DELAY"
    assert all(n.startswith("OP_UNIQUE_CARRIER_") for n in names[2:-7])


@pytest.mark.parametrize("reg", [0.01, 0.04])
def test_ridge_matches_closed_form(spark, model_rows, reg):
    encoded = models.encode(models.fit_encoder(model_rows), model_rows)
    fitted = models.CANDIDATES[0].estimator(24).setRegParam(reg).fit(encoded)
    x, y = _xy(encoded)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    cov = xc.T @ xc / len(y)
    c = xc.T @ yc / len(y)
    sigma = y.std()
    keep = np.diag(cov) > 0
    beta = np.zeros(x.shape[1])
    sub = cov[np.ix_(keep, keep)]
    beta[keep] = np.linalg.solve(sub + (reg / sigma) * np.diag(np.diag(sub)), c[keep])
    assert np.allclose(fitted.coefficients.toArray(), beta, rtol=1e-6, atol=1e-8)
    assert fitted.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ beta, abs=1e-6)


@pytest.mark.parametrize("number", [2, 3])
def test_trees_beat_the_mean_on_held_out_rows_and_repeat(spark, model_rows, number):
    split = models.train_test_split(model_rows)
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    encoder = models.fit_encoder(train)
    enc_train, enc_test = models.encode(encoder, train), models.encode(encoder, test)
    est = models.CANDIDATES[number].estimator(24)
    first = models.score(est.fit(enc_train), enc_test)
    second = models.score(est.fit(enc_train), enc_test)
    metrics = models.regression_metrics(first.withColumn("g", F.lit(1)), ["g"]).first()
    assert metrics.r2 > 0
    assert sorted(r.prediction for r in first.collect()) == sorted(r.prediction for r in second.collect())


def test_selection_leaderboard_repeats_and_scores_are_consistent(spark, small_dir):
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    with model_plans.selected_model(spark, small_dir) as one, model_plans.selected_model(spark, small_dir) as two:
        pass
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    a = sorted(one.board.collect())
    b = sorted(two.board.collect())
    assert [(r.candidate, r.family, r.params) for r in a] == [
        (0, "linear", "regParam=0.01"), (1, "linear", "regParam=0.04"),
        (2, "decision_tree", "maxDepth=5,maxBins=32"), (3, "random_forest", "numTrees=20,maxDepth=5")]
    assert [r.mean_r2 for r in a] == pytest.approx([r.mean_r2 for r in b], abs=1e-9)
    assert all(r.mean_r2 <= 1 for r in a)
    bw = models.best_and_worst(one.board).first()
    assert bw.best_mean_r2 == max(r.mean_r2 for r in a) and bw.worst_mean_r2 == min(r.mean_r2 for r in a)
    scored = model_plans._scored_test(one)
    labels = sorted(r.label for r in scored.collect())
    test_labels = sorted(r.DEP_DELAY_NEW for r in model_plans.train_test_split(spark, small_dir)
                         .where("split = 'test'").collect())
    assert labels == test_labels
    assert all(math.isfinite(r.prediction) for r in scored.collect())
    metrics = {(r.model, r.split): r for r in model_plans._metrics(one).collect()}
    assert len(metrics) == 4
    assert all(r.rmse >= 0 and r.r2 <= 1 for r in metrics.values())
    assert metrics[("baseline", "train")].r2 >= 0
    density = models.prediction_density(scored).agg(F.sum("points")).first()[0]
    assert density == len(labels)


def test_metrics_r2_null_for_constant_label(spark):
    scored = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    row = models.regression_metrics(scored.withColumn("g", F.lit(1)), ["g"]).first()
    assert row.r2 is None and row.rmse == pytest.approx(1.0)


def test_null_label_or_predictor_is_an_error(spark, model_rows):
    encoder = models.fit_encoder(model_rows)
    bad = model_rows.limit(3).withColumn("DEP_DELAY_NEW", F.lit(None).cast("double"))
    with pytest.raises(Exception):
        models.encoded_features(models.encode(encoder, bad)).collect()
    bad = model_rows.limit(3).withColumn("AIR_TIME", F.lit(None).cast("double"))
    with pytest.raises(Exception):
        models.encoded_features(models.encode(encoder, bad)).collect()


def test_month_scoring_reruns_without_duplicates(spark, small_dir):
    first = model_plans.score_loaded_flights(spark, small_dir).collect()
    second = model_plans.score_loaded_flights(spark, small_dir)
    assert second.count() == len(first)
    assert second.select("FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN").distinct().count() == len(first)
    assert sorted(first) == sorted(second.collect())


def test_tree_and_forest_queries_report_importances(spark, small_dir):
    for query in (model_plans.decision_tree_delay_model, model_plans.random_forest_delay_model):
        rows = query(spark, small_dir).collect()
        names = [r.term for r in rows]
        assert names[:2] == ["DAY_OF_MONTH", "DAY_OF_WEEK"] and names[-1] == "LATE_AIRCRAFT_DELAY"
        assert sum(r.importance for r in rows) == pytest.approx(1.0)
        assert all(r.importance >= 0 for r in rows)


def test_linear_query_saves_its_pipeline(spark, small_dir):
    from pyspark.ml import PipelineModel

    from tarmac.session import latest_run

    coefs = {r.term: r.coefficient for r in model_plans.linear_delay_model(spark, small_dir).collect()}
    assert "intercept" in coefs and len(coefs) > 10
    run = latest_run(spark, "linear_delay_model", small_dir, "model/metadata/_SUCCESS")
    saved = PipelineModel.load(f"{run}/model")
    assert saved.stages[-1].intercept == pytest.approx(coefs["intercept"])


def test_unseen_carrier_is_an_error(spark, model_rows):
    encoder = models.fit_encoder(model_rows)
    unseen = model_rows.limit(2).withColumn("OP_UNIQUE_CARRIER", F.lit("ZZ(9)"))
    with pytest.raises(Exception):
        models.encoded_features(models.encode(encoder, unseen)).collect()
