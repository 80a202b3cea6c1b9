"""Fare model: repeatable splits, category index, feature pipeline, regression.

The feature pipeline is an MLlib ``Pipeline``: frequency-ordered string
indexers, one-hot encoders (an unseen or NULL value encodes as all zeros),
division of passengers, distance and hour by their sample deviation, and an
assembler. One-hot blocks stay sparse, the indexers are fitted with one
distributed count per column, and the fitted pipeline saves and reloads as a
whole, regression included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["pickup_location_id", "dropoff_location_id", "day_of_week"]
NUMERIC = ["passenger_count", "trip_distance", "pickup_time"]
LABEL = "total_amount"
BUCKETS = 10000


def hash_bucket(df: DataFrame, salt: str) -> F.Column:
    """A bucket 0..9999 from the row's content and a salt.

    The same row always lands in the same bucket whatever the partitioning,
    and different salts give independent buckets.
    """
    return F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in df.columns]), F.lit(BUCKETS))


def split_train_test(df: DataFrame, test: float = 0.2, salt: str = "fare-split") -> DataFrame:
    """``df`` with ``split`` = 'test' for a repeatable ``test`` share, else 'train'."""
    bucket = hash_bucket(df, salt)
    return df.withColumn("split", F.when(bucket < int(round(test * BUCKETS)), F.lit("test"))
                         .otherwise(F.lit("train")))


def sample_rows(df: DataFrame, fraction: float = 0.1, salt: str = "fare-tuning") -> DataFrame:
    """A repeatable sample without replacement, independent of the split."""
    return df.where(hash_bucket(df, salt) < int(round(fraction * BUCKETS)))


def add_folds(df: DataFrame, folds: int, salt: str = "fare-folds") -> DataFrame:
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in df.columns]),
                                        F.lit(folds)).cast("int"))


def category_index(features: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Label index per categorical value: descending frequency, ties by text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    counts = (features.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("label_index"),
                         "frequency")


def deviations(df: DataFrame, columns=NUMERIC) -> dict[str, float]:
    """Sample standard deviation per numeric column (1 when zero or undefined)."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (row[c] if row[c] not in (None, 0.0) and row[c] == row[c] else 1.0) for c in columns}


def feature_stages(scales: dict[str, float]) -> list:
    """Stages that turn fare_features rows into a ``features`` vector.

    The indexers send unseen and NULL values to one extra index past the
    fitted labels; the encoders drop that last slot, so such values encode
    as an all-zero block exactly as long as the label list.
    """
    indexed = [f"{c}_index" for c in CATEGORICAL]
    onehot = [f"{c}_onehot" for c in CATEGORICAL]
    scaled = [f"{c}_scaled" for c in NUMERIC]
    scale_sql = ", ".join(f"CAST({c} AS DOUBLE) / {float(scales[c])!r} AS {c}_scaled" for c in NUMERIC)
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        SQLTransformer(statement=f"SELECT *, {scale_sql} FROM __THIS__"),
        VectorAssembler(inputCols=onehot + scaled, outputCol="features", handleInvalid="keep"),
    ]


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit the feature pipeline on training rows only."""
    return Pipeline(stages=feature_stages(deviations(train))).fit(train)


def feature_vectors(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``features`` as an array of doubles and the label, one row per input row."""
    return model.transform(df).select(vector_to_array("features").alias("features"), LABEL)


def regression(reg_param: float = 0.0, alpha: float = 0.0, max_iter: int = 100) -> LinearRegression:
    """Least squares with intercept; ``alpha`` is the L1 share of the penalty.

    The 'auto' solver uses the normal equations and falls back to
    quasi-Newton when one-hot blocks make them singular; either way the
    fitted values are the least-squares ones.
    """
    return LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                            regParam=reg_param, elasticNetParam=alpha, maxIter=max_iter,
                            solver="auto")


def fit_fare_model(train: DataFrame, reg_param: float = 0.0, alpha: float = 0.0,
                   max_iter: int = 100) -> PipelineModel:
    """Feature pipeline and regression fitted together on ``train``."""
    stages = feature_stages(deviations(train)) + [regression(reg_param, alpha, max_iter)]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, df: DataFrame, keep=("trip_distance", "day_of_week", LABEL)) -> DataFrame:
    return model.transform(df).select(*keep, "prediction")


def metrics(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """RMSE and R² of predictions, in one aggregation."""
    resid = F.col(label) - F.col("prediction")
    stats = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(resid * resid).alias("mse"),
                       F.var_pop(label).alias("var"))
    return stats.select("rows", F.sqrt("mse").alias("rmse"),
                        (F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"))


def monthly_errors(scored: DataFrame, baseline: float | None, label: str = LABEL) -> DataFrame:
    """Per ``month``: trips, means, and the mean absolute error of the model and of ``baseline``."""
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(label).alias("mean_total_amount"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(F.abs(F.col(label) - F.col("prediction"))).alias("model_error"),
        F.avg(F.abs(F.col(label) - F.lit(baseline).cast("double"))).alias("baseline_error"))
