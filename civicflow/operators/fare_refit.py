"""A fare model that takes in new months from sums, without reading earlier trips again.

Each month leaves one row per pair of zones: trips, and sums of the fares, of the model's inputs
and of their products. Such rows add up, so the model before any month comes from the small table
of sums. A model is a line over distance and passengers, plus what trips from and to each zone
cost more or less than the line says.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.dimensions import broadcast_if_small

LABEL = "total_amount"
#: Distance is cut at 3, 15 and 40 miles: a mile costs less on longer trips, and a broken meter's
#: thousand miles must not turn the line.
INPUTS = {
    "short": "least(trip_distance, 3)", "middle": "greatest(least(trip_distance, 15) - 3, 0)",
    "long": "greatest(least(trip_distance, 40) - 15, 0)", "passengers": "passenger_count",
}
PAIRS = ["pickup_location_id", "dropoff_location_id"]
#: Every variable of the fit with the fare last, and their products.
VARIABLES = {**INPUTS, "fare": LABEL}
PRODUCTS = list(combinations_with_replacement(VARIABLES, 2))
SUMS = ["trips", *[f"sum_{v}" for v in VARIABLES], *[f"sum_{a}_{b}" for a, b in PRODUCTS]]
#: Zones with few trips are drawn towards the line by as many trips without a difference.
PRIOR_TRIPS = 20.0

SUMS_SCHEMA = "pickup_location_id bigint, dropoff_location_id bigint, trips bigint, " + ", ".join(f"{s} double" for s in SUMS[1:]) + ", month date"
LINES_SCHEMA = "trained_trips bigint, mean_fare double, intercept double, " + ", ".join(f"{x}_mean double, {x}_scale double, by_{x} double" for x in INPUTS) + ", month date"
EFFECTS_SCHEMA = "side string, zone bigint, effect double, month date"
ERRORS_SCHEMA = "trained_trips bigint, trips bigint, model_error double, first_model_error double, baseline_error double, month date"


def monthly_sums(features: DataFrame) -> DataFrame:
    """What the model needs of ``features`` (with ``month``), per month and pair of zones."""
    values = {name: F.expr(text).cast("double") for name, text in VARIABLES.items()}
    return features.groupBy("month", *PAIRS).agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(x).alias(f"sum_{name}") for name, x in values.items()],
        *[F.sum(values[a] * values[b]).alias(f"sum_{a}_{b}") for a, b in PRODUCTS])


def _line(totals: dict) -> tuple:
    """The least-squares line from sums over all earlier trips, with the scaling of its inputs."""
    n, names = totals["trips"], list(VARIABLES)
    mean = np.array([totals[f"sum_{v}"] for v in names]) / n
    spread = np.zeros((len(names), len(names)))
    for a, b in PRODUCTS:
        i, j = names.index(a), names.index(b)
        spread[i, j] = spread[j, i] = totals[f"sum_{a}_{b}"] / n - mean[i] * mean[j]
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    scale = np.where(scale > 1e-9, scale, 1.0)
    scaled = spread / np.outer(scale, scale)
    slopes = np.linalg.lstsq(scaled[:-1, :-1], scaled[:-1, -1], rcond=1e-10)[0] * scale[-1]
    inputs = [float(x) for i in range(len(INPUTS)) for x in (mean[i], scale[i], slopes[i])]
    return int(n), float(mean[-1]), float(mean[-1]), *inputs


def _estimate() -> Column:
    """The line's fare for a row with the inputs as columns."""
    terms = [F.col(f"by_{x}") * (F.col(x) - F.col(f"{x}_mean")) / F.col(f"{x}_scale") for x in INPUTS]
    return sum(terms, F.col("intercept"))


def _keep(table: DataFrame, path: str) -> None:
    """Write ``table`` by month; months that it does not hold stay as they are."""
    table.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def fit_months(spark: SparkSession, state: str, months: list, least_trips: int = 1000) -> None:
    """Fit and save the model before each of ``months``, from the saved sums of earlier ones."""
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{state}/sums")
    asked = spark.createDataFrame([(m,) for m in months], "_month date")
    earlier = (sums.join(F.broadcast(asked), F.col("month") < F.col("_month")).groupBy(F.col("_month").alias("month"), *PAIRS)
               .agg(*[F.sum(s).alias(s) for s in SUMS]))
    _keep(earlier, f"{state}/earlier")
    earlier = spark.read.schema(SUMS_SCHEMA).parquet(f"{state}/earlier").where(F.col("month").isin(months))
    totals = earlier.groupBy("month").agg(*[F.sum(s).alias(s) for s in SUMS]).where(F.col("trips") >= least_trips)
    rows = [(*_line(r.asDict()), r["month"]) for r in totals.collect()]      # a row per month
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    _keep(lines, f"{state}/lines")
    # Sums of inputs over a pair's trips, minus what the line says for them: sums again.
    said = sum((F.col(f"by_{x}") * (F.col(f"sum_{x}") - F.col("trips") * F.col(f"{x}_mean")) / F.col(f"{x}_scale") for x in INPUTS),
               F.col("trips") * F.col("intercept"))
    left = earlier.join(F.broadcast(lines), "month").select("month", *PAIRS, "trips", (F.col("sum_fare") - said).alias("rest"))
    effect = F.sum("rest") / (F.sum("trips") + F.lit(PRIOR_TRIPS))
    pickups = left.groupBy("month", "pickup_location_id").agg(effect.alias("pickup"))
    after = (left.join(pickups, ["month", "pickup_location_id"])
             .withColumn("rest", F.col("rest") - F.col("trips") * F.col("pickup")))
    dropoffs = after.groupBy("month", "dropoff_location_id").agg(effect.alias("effect"))
    _keep(pickups.select(F.lit("pickup").alias("side"), F.col("pickup_location_id").alias("zone"), F.col("pickup").alias("effect"), "month")
          .unionByName(dropoffs.select(F.lit("dropoff").alias("side"), F.col("dropoff_location_id").alias("zone"), "effect", "month")),
          f"{state}/effects")


def predict(trips: DataFrame, lines: DataFrame, effects: DataFrame, name: str) -> DataFrame:
    """``trips`` with the fare ``name`` by the saved model of their ``model_month``. Zones that the
    model never saw have no effect of their own; trips without a model are left out."""
    out = trips.join(F.broadcast(lines.withColumnRenamed("month", "model_month")), "model_month")
    for side in ("pickup", "dropoff"):
        own = effects.where(F.col("side") == side).select(F.col("month").alias("model_month"), F.col("zone").alias(f"{side}_location_id"),
                                                          F.col("effect").alias(f"_{side}"))
        out = out.join(broadcast_if_small(own), ["model_month", f"{side}_location_id"], "left")
    fare = _estimate() + F.coalesce("_pickup", F.lit(0.0)) + F.coalesce("_dropoff", F.lit(0.0))
    return out.select(*[F.col(c) for c in trips.columns], fare.alias(name), "trained_trips", "mean_fare")


def take_in(features: DataFrame, state: str, least_trips: int = 1000) -> DataFrame:
    """Take in the months of ``features`` (fare features with ``month``) and return all errors so far.

    ``state`` keeps the sums, models and errors of every month. Each new month is scored by the
    model fitted on all months before it, by the first model ever fitted and by the earlier mean;
    then its sums are there for later months. Only the trips of ``features`` are read.
    """
    spark = features.sparkSession
    _keep(monthly_sums(features), f"{state}/sums")
    months = [r["month"] for r in features.select("month").distinct().collect()]
    fit_months(spark, state, months, least_trips)
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{state}/lines")
    effects = spark.read.schema(EFFECTS_SCHEMA).parquet(f"{state}/effects")
    first = lines.agg(F.min("month")).first()[0]
    inputs = [F.expr(text).cast("double").alias(name) for name, text in INPUTS.items()]
    trips = features.select("month", *PAIRS, F.col(LABEL).alias("fare"), *inputs)
    scored = predict(trips.withColumn("model_month", F.lit(first).cast("date")), lines, effects, "first_fare").drop("trained_trips", "mean_fare")
    scored = predict(scored.withColumn("model_month", F.col("month")), lines, effects, "model_fare")
    error = lambda guess: F.avg(F.abs(F.col("fare") - F.col(guess)))
    _keep(scored.groupBy("month", "trained_trips").agg(F.count(F.lit(1)).alias("trips"), error("model_fare").alias("model_error"),
                                                      error("first_fare").alias("first_model_error"), error("mean_fare").alias("baseline_error")),
          f"{state}/errors")
    return spark.read.schema(ERRORS_SCHEMA).parquet(f"{state}/errors").select(
        "month", "trained_trips", "trips", "model_error", "first_model_error", "baseline_error")
