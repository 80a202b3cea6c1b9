"""Fare model: split laws, category index, feature vectors, least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators import fares as ops
from civicflow.operators.fare_tuning import tune
from civicflow.plans import fares as plans
from civicflow.plans import trips as trip_plans
from tests.conftest import assert_same, sql_rows


def test_category_index_matches_sql(spark, sf_dir):
    assert_same(plans.category_index(spark, sf_dir), sf_dir, plans.CATEGORY_INDEX_SQL)


def test_split_is_repeatable_and_about_twenty_percent(spark, sf_dir):
    features = trip_plans.fare_features(spark, sf_dir)
    a = ops.split_train_test(features)
    b = ops.split_train_test(features.repartition(7))
    key = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert key(a) == key(b)
    n = features.count()
    n_test = a.where("split = 'test'").count()
    assert abs(n_test / n - 0.2) < 0.02
    assert a.count() == n


def test_tuning_sample_draws_training_rows(spark, sf_dir):
    sample = plans.tuning_sample(spark, sf_dir)
    train = ops.split_train_test(trip_plans.fare_features(spark, sf_dir)).where("split = 'train'").drop("split")
    assert sample.exceptAll(train).count() == 0
    assert abs(sample.count() - 0.1 * train.count()) <= 0.15 * 0.1 * train.count()


def test_training_sets_written(spark, sf_dir, tmp_path):
    out = plans.write_training_sets(trip_plans.fare_features(spark, sf_dir), str(tmp_path / "sets"))
    assert out["counts"]["train"] + out["counts"]["test"] == trip_plans.fare_features(spark, sf_dir).count()


def _design(spark, sf_dir):
    """Feature matrix built directly from the feature definition (NumPy)."""
    feats = trip_plans.fare_features(spark, sf_dir).toPandas()
    index = {(r[0], r[1]): r[2] for r in sql_rows(sf_dir, plans.CATEGORY_INDEX_SQL)}
    sizes = {c: sum(1 for k in index if k[0] == c) for c in ops.CATEGORICAL}
    blocks = []
    for c in ops.CATEGORICAL:
        m = np.zeros((len(feats), sizes[c]))
        for i, v in enumerate(feats[c]):
            j = index.get((c, str(v)))
            if j is not None:
                m[i, j] = 1.0
        blocks.append(m)
    nums = feats[ops.NUMERIC].to_numpy(float)
    sd = nums.std(axis=0, ddof=1)
    sd[sd == 0] = 1.0
    return np.hstack(blocks + [nums / sd]), feats["total_amount"].to_numpy(float)


def test_feature_vectors_follow_definition(spark, sf_dir):
    x, y = _design(spark, sf_dir)
    got = plans.fare_feature_vectors(spark, sf_dir).collect()
    gx = np.array([r["features"] for r in got])
    assert gx.shape == x.shape
    assert np.allclose(gx, x)
    assert np.allclose([r["total_amount"] for r in got], y)


def test_unpenalised_fit_matches_least_squares(spark, sf_dir):
    x, y = _design(spark, sf_dir)
    xi = np.hstack([x, np.ones((len(y), 1))])
    w, *_ = np.linalg.lstsq(xi, y, rcond=None)
    got = np.array([r["prediction"] for r in plans.fare_regression(spark, sf_dir).collect()])
    assert np.max(np.abs(got - xi @ w)) < 1e-3


def test_unseen_category_encodes_as_zeros(spark):
    train = spark.createDataFrame(
        [(1.0, 1, 2, 1.0, 5, "Monday", 10.0), (2.0, 1, 3, 2.0, 6, "Tuesday", 12.0),
         (1.0, 4, 2, 3.0, 7, "Monday", 15.0)],
        "passenger_count double, pickup_location_id long, dropoff_location_id long, trip_distance double, pickup_time int, day_of_week string, total_amount double")
    test = spark.createDataFrame([(1.0, 99, None, 1.0, 5, "Sunday", 10.0)], train.schema)
    model = ops.fit_features(train)
    vec = ops.feature_vectors(model, test).first()["features"]
    assert vec[:2 + 2 + 2] == [0.0] * 6 and len(vec) == 9


def test_elastic_net_and_tuning_run(spark, sf_dir):
    scored = plans.elastic_net_fares(spark, sf_dir)
    assert scored.count() == trip_plans.fare_features(spark, sf_dir).count()
    scores = plans.fare_tuning(spark, sf_dir).collect()
    assert len(scores) == 4 and sum(r["best"] for r in scores) == 1
    best = [r for r in scores if r["best"]][0]
    assert best["rmse"] == min(r["rmse"] for r in scores)


def test_tuning_agrees_with_models_fitted_on_the_trips(spark, sf_dir):
    sample = trip_plans.fare_features(spark, sf_dir)
    folded = ops.add_folds(sample, 2).cache()
    pairs = {(0.1, 0.01): [], (0.5, 0.5): []}
    for (alpha, reg_param), errors in pairs.items():
        for fold in range(2):
            model = ops.fit_fare_model(folded.where(F.col("fold") != fold), reg_param, alpha, max_iter=500)
            errors.append(ops.metrics(ops.score(model, folded.where(F.col("fold") == fold))).first()["rmse"])
    scores = {(r["alpha"], r["reg_param"]): r["rmse"] for r in tune(sample, [0.1, 0.5], [0.01, 0.5], folds=2).collect()}
    for pair, errors in pairs.items():
        assert scores[pair] == pytest.approx(np.mean(errors), rel=1e-3)


def test_tuning_of_few_odd_trips(spark):
    # made-up trips: an unknown zone, a missing number, and too few for every fold
    trips = spark.createDataFrame(
        [(1.0, 1, 2, 1.0, 5, "Monday", 10.0), (2.0, None, 3, 2.0, 6, "Tuesday", 12.0), (None, 4, 2, 3.0, 7, None, 15.0)],
        "passenger_count double, pickup_location_id long, dropoff_location_id long, trip_distance double, pickup_time int, day_of_week string, total_amount double")
    assert all(r["rmse"] >= 0 for r in tune(trips, folds=2).collect())
    assert tune(trips.limit(0)).count() == 0


def test_fare_job_saves_reloadable_model(spark, sf_dir, tmp_path):
    out = plans.run_fare_job(spark, sf_dir, str(tmp_path / "job"), train_iter=20)
    scored = spark.read.parquet(out["scored"])
    assert scored.count() == sum(out["counts"].values())
    metrics = {r["split"]: r for r in spark.read.parquet(out["metrics"]).collect()}
    assert metrics["train"]["r2"] > 0.5
    assert metrics["test"]["r2"] > 0.5          # held-out rows, never seen by tuning or training
    from pyspark.ml import PipelineModel
    reloaded = PipelineModel.load(out["model"])
    assert reloaded.stages[-1].coefficients.size > 0


def test_split_and_sample_sizes_on_a_larger_table(spark):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), "sf0.1")
    features = trip_plans.fare_features(spark, folder)
    split = ops.split_train_test(features)
    n = features.count()
    n_test = split.where("split = 'test'").count()
    assert n > 10_000 and abs(n_test / n - 0.2) <= 0.01
    n_sample = plans.tuning_sample(spark, folder).count()
    assert abs(n_sample - 0.1 * (n - n_test)) <= 0.1 * 0.1 * (n - n_test)
