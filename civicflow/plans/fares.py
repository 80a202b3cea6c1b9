"""Fare model queries and the fare job: split, sample, tune, train, score, save."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.dates import month_start
from civicflow.operators import fare_refit, fare_tuning as tuning
from civicflow.operators import fares as ops
from civicflow.operators import trips as trip_ops
from civicflow.session import run_folder
from civicflow.sources.tables import read_yellow_trips
from civicflow.streaming.batches import make_folder

log = logging.getLogger(__name__)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.fare_features(read_yellow_trips(spark, folder))


def write_training_sets(features: DataFrame, out_dir: str, test: float = 0.2) -> dict:
    """Split 80/20 and write ``train`` and ``test`` tables (overwriting).

    Returns the paths and the row count of each split.
    """
    spark = features.sparkSession
    ops.split_train_test(features, test).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(out_dir)
    paths = {name: f"{out_dir}/split={name}" for name in ("train", "test")}
    for path in paths.values():                     # a split may be empty
        make_folder(spark, path)
    counts = dict.fromkeys(paths, 0) | {r["split"]: r["count"] for r in
                                        spark.read.schema("split string").parquet(out_dir).groupBy("split").count().collect()}
    log.info("fare training sets: %s", counts)
    return {"paths": paths, "counts": counts}


def fare_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Fare features split 80/20 by a repeatable hash, written as two tables, with ``split``."""
    features, out_dir = _features(spark, folder), run_folder(spark, "fare_training_sets")
    write_training_sets(features, out_dir)
    return spark.read.schema(features.withColumn("split", F.lit("")).schema).parquet(out_dir)


def tuning_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable 10% sample of the training rows, independent of the split, for cheap tuning."""
    train = ops.split_train_test(_features(spark, folder)).where(F.col("split") == "train").drop("split")
    return ops.sample_rows(train, fraction)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label index of each zone and weekday value by descending frequency, ties by text."""
    return ops.category_index(_features(spark, folder))


def fare_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot zones and weekday, then passengers, distance and hour over their deviations."""
    features = _features(spark, folder)
    return ops.feature_vectors(ops.fit_features(features), features)


def fare_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised least-squares fare model on the feature vector; a prediction per trip."""
    features = _features(spark, folder)
    return ops.score(ops.fit_fare_model(features), features)


def elastic_net_fares(spark: SparkSession, folder: str, alpha: float = 0.1,
                      reg_param: float = 0.01) -> DataFrame:
    """Elastic-net fare model (``alpha`` = L1 share, ``reg_param`` = strength); a prediction per trip."""
    features = _features(spark, folder)
    return ops.score(ops.fit_fare_model(features, reg_param, alpha, max_iter=50), features)


def fare_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated RMSE for each grid pair of L1 share and strength; ``best`` marks the winner."""
    return tuning.tune(tuning_sample(spark, folder))


def run_fare_job(spark: SparkSession, folder: str, out_dir: str, alphas=tuning.DEFAULT_ALPHAS,
                 reg_params=tuning.DEFAULT_REG_PARAMS, folds: int = 3, train_iter: int = 50) -> dict:
    """Preprocess, split, sample and tune, train, score and save the fare model.

    Stages hand over through Parquet tables below ``out_dir``: the training
    sets, the tuning scores with the chosen pair, the scored trips, the
    train/test metrics, and the saved pipeline model (reloaded to score).
    """
    features = _features(spark, folder)
    sets = write_training_sets(features, f"{out_dir}/sets")
    train, test = (spark.read.schema(features.schema).parquet(sets["paths"][name]) for name in ("train", "test"))
    scores = tuning.tune(ops.sample_rows(train), alphas, reg_params, folds)
    scores.write.mode("overwrite").parquet(f"{out_dir}/tuning")
    (spark.read.parquet(f"{out_dir}/tuning").where("best").select("alpha", "reg_param").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(f"{out_dir}/best_params"))
    # the training stage takes the chosen pair from the stored parameter file
    best = (spark.read.option("header", True).schema("alpha double, reg_param double")
            .csv(f"{out_dir}/best_params").first())
    model = ops.fit_fare_model(train, best["reg_param"], best["alpha"], train_iter)
    model.write().overwrite().save(f"{out_dir}/model")
    reloaded = PipelineModel.load(f"{out_dir}/model")
    scored = (ops.score(reloaded, train).withColumn("split", F.lit("train"))
              .unionByName(ops.score(reloaded, test).withColumn("split", F.lit("test"))))
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    stored = spark.read.parquet(f"{out_dir}/scored")
    (ops.metrics(stored.where("split = 'train'")).withColumn("split", F.lit("train"))
     .unionByName(ops.metrics(stored.where("split = 'test'")).withColumn("split", F.lit("test")))
     .write.mode("overwrite").parquet(f"{out_dir}/metrics"))
    return {"scored": f"{out_dir}/scored", "model": f"{out_dir}/model",
            "metrics": f"{out_dir}/metrics", "tuning": f"{out_dir}/tuning",
            "alpha": best["alpha"], "reg_param": best["reg_param"], "counts": sets["counts"]}


def fare_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fare job; returns the scored training and test trips."""
    out = run_fare_job(spark, folder, run_folder(spark, "fare_model_job"))
    return spark.read.parquet(out["scored"])


def score_later_months(trips: DataFrame, model_dir: str, baseline: float | None, out_dir: str,
                       start="2021-08-01", end="2023-01-01") -> DataFrame:
    """Score the trips of ``[start, end)`` with a saved model; its error per month.

    The scored trips are written below ``out_dir``. ``baseline`` is the constant prediction that
    the model is held against.
    """
    spark = trips.sparkSession
    month = month_start(F.col("tpep_pickup_datetime")).alias("month")
    scored = ops.score(PipelineModel.load(model_dir), trip_ops.fare_features(trips, start, end, keep=[month]),
                       keep=("month", *trip_ops.FARE_FEATURE_COLUMNS))
    scored.write.mode("overwrite").parquet(f"{out_dir}/later_trips")
    return ops.monthly_errors(spark.read.parquet(f"{out_dir}/later_trips"), baseline)


def fare_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Error per month of the saved fare model on later trips, to show when to retrain."""
    out_dir = run_folder(spark, "fare_scoring_job")
    out = run_fare_job(spark, folder, out_dir)
    mean = spark.read.parquet(out["scored"]).agg(F.avg(ops.LABEL)).first()[0]
    return score_later_months(read_yellow_trips(spark, folder), out["model"], mean, out_dir)


def fare_refit_job(spark: SparkSession, folder: str, start="2021-01-01", end="2023-01-01") -> DataFrame:
    """Error per month of a fare model refitted before it, of the first model and of the mean fare."""
    month = month_start(F.col("tpep_pickup_datetime")).alias("month")
    features = trip_ops.fare_features(read_yellow_trips(spark, folder), start, end, keep=[month])
    return fare_refit.take_in(features, run_folder(spark, "fare_refit_job"))


CATEGORY_INDEX_SQL = """
WITH f AS (SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
                  dayname(tpep_pickup_datetime) AS day_of_week
           FROM yellow_trips
           WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
             AND passenger_count < 4 AND CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-01-01'
             AND CAST(tpep_pickup_datetime AS DATE) < DATE '2021-08-01'),
p AS (SELECT 'pickup_location_id' AS column_name, CAST(pickup_location_id AS VARCHAR) AS value FROM f
      UNION ALL SELECT 'dropoff_location_id', CAST(dropoff_location_id AS VARCHAR) FROM f
      UNION ALL SELECT 'day_of_week', day_of_week FROM f),
c AS (SELECT column_name, value, count(*) AS frequency FROM p WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS label_index,
       frequency
FROM c
"""
