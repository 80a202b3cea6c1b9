"""Taxi trip queries: enrichment, cleaning job, profiles and demand reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import period_profile, regression, trips as ops, zone_demand
from civicflow.session import run_folder
from civicflow.sources.tables import read_table, read_yellow_trips


def _inputs(spark: SparkSession, folder: str):
    return read_yellow_trips(spark, folder), read_table(spark, folder, "taxi_zones")


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every taxi trip flattened with dates, hours, amounts and zone names."""
    trips, zones = _inputs(spark, folder)
    return ops.enrich_trips(trips, zones)


def cleaned_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cleaning job with default parameters, computed lazily."""
    trips, zones = _inputs(spark, folder)
    return ops.clean_trips(trips, zones)


def run_trip_cleaning(spark: SparkSession, folder: str, out_dir: str,
                      start=ops.CLEAN_START, end=ops.CLEAN_END) -> dict[str, str]:
    """The trip cleaning job: check, enrich, clean, write cleaned rows and profiles.

    Fails when the trip table's 19 columns or types differ from the expected
    schema. Writes ``cleaned`` (Parquet, overwritten) and ``profile`` (the raw
    and cleaned statistics) below ``out_dir`` and returns their paths.
    """
    trips, zones = _inputs(spark, folder)
    cleaned_path, profile_path = f"{out_dir}/cleaned", f"{out_dir}/profile"
    ops.clean_trips(trips, zones, start, end).write.mode("overwrite").parquet(cleaned_path)
    ops.trip_profile(trips, start, end).coalesce(1).write.mode("overwrite").parquet(profile_path)
    return {"cleaned": cleaned_path, "profile": profile_path}


def trip_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job; returns the written cleaned trips."""
    paths = run_trip_cleaning(spark, folder, run_folder(spark, "trip_cleaning"))
    return spark.read.parquet(paths["cleaned"])


def trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column statistics of raw and cleaned trips."""
    return ops.trip_profile(read_yellow_trips(spark, folder))


def run_period_profile(spark: SparkSession, folder: str, out_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Write one summary per pickup date and column, then answer ``periods`` from them alone."""
    period_profile.daily_summaries(read_yellow_trips(spark, folder)).write.mode("overwrite").parquet(f"{out_dir}/daily_summaries")
    summaries = spark.read.parquet(f"{out_dir}/daily_summaries")
    calendar = period_profile.calendar_periods(summaries)
    return period_profile.period_profile(summaries, calendar if periods is None else periods)


def period_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the trip columns in every calendar month and year."""
    return run_period_profile(spark, folder, run_folder(spark, "period_profile"))


def run_demand_forecast(spark: SparkSession, folder: str, out_dir: str, start: dt.datetime = dt.datetime(2022, 7, 25),
                        period_start: dt.datetime = dt.datetime(2021, 1, 1), period_end: dt.datetime = dt.datetime(2022, 8, 1)) -> DataFrame:
    """Count pickups per zone and hour, fit and save the demand model, and forecast the week from ``start``."""
    trips = ops.clean_raw_trips(read_yellow_trips(spark, folder), period_start.date(), period_end.date())
    zone_demand.hourly_pickups(trips, start).write.mode("overwrite").parquet(f"{out_dir}/pickups")
    pickups = spark.read.parquet(f"{out_dir}/pickups")
    zone_demand.fit_demand(pickups, period_start, start).write.mode("overwrite").parquet(f"{out_dir}/model")
    return zone_demand.forecast_week(spark, f"{out_dir}/model", pickups, start)


def zone_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected pickups per zone and hour of the coming week, beside what came and the week before."""
    return run_demand_forecast(spark, folder, run_folder(spark, "zone_demand"))


def first_trips(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` trips in a total order led by pickup time."""
    return ops.first_trips(read_yellow_trips(spark, folder), n)


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean total and mean distance per pickup and drop-off borough."""
    trips, zones = _inputs(spark, folder)
    return ops.borough_flows(trips, zones)


def hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and mean total per pickup zone and hour, with the zone's share."""
    return ops.hourly_zone_demand(read_yellow_trips(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median, 90th and 99th percentile of totals per payment code."""
    return ops.approx_fare_quantiles(read_yellow_trips(spark, folder))


def monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup month, newest first."""
    return ops.monthly_trips(read_yellow_trips(spark, folder))


def daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per pickup date."""
    return ops.daily_trips(cleaned_trips(spark, folder))


def daily_weekday_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per pickup date with its weekday."""
    return ops.daily_weekday_trips(cleaned_trips(spark, folder))


def weekday_median_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Median daily trips per weekday, Sunday first."""
    return ops.weekday_median(daily_weekday_trips(spark, folder))


def payment_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fare mean and deviation per payment code, with its label."""
    return ops.payment_stats(cleaned_trips(spark, folder))


def out_of_period_trips(spark: SparkSession, folder: str, before="2021-01-01") -> DataFrame:
    """Pickup date and hour of trips before ``before``."""
    return ops.out_of_period(read_yellow_trips(spark, folder), before)


def distance_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and total of plausible 2022 trips."""
    return ops.distance_fares(read_yellow_trips(spark, folder))


def fare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model input rows of plausible early-2021 trips."""
    return ops.fare_features(read_yellow_trips(spark, folder))


def distance_fare_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of total on distance."""
    return regression.line_fit(distance_fares(spark, folder))


def fare_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and R² of that line on its own rows."""
    return regression.line_fit_metrics(distance_fares(spark, folder))


#: What-if trip distances scored by the distance-only fare line.
QUOTE_DISTANCES = [1.1, 5.5, 10.5, 30.0]


def quote_fares(spark: SparkSession, folder: str, distances=None) -> DataFrame:
    """Line predictions for a list of what-if distances."""
    points = spark.createDataFrame([(float(d),) for d in (distances or QUOTE_DISTANCES)],
                                   "trip_distance double")
    return regression.predict_line(points, distance_fare_line(spark, folder))


def zone_pair_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and fares per pickup and drop-off zone pair."""
    return ops.zone_pair_revenue(read_yellow_trips(spark, folder))


def borough_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and mean total per pickup borough and hour."""
    trips, zones = _inputs(spark, folder)
    return ops.borough_hourly_demand(trips, zones)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

ENRICHED_TRIPS_SQL = """
SELECT t.vendorid AS vendor_id,
       CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(t.tpep_dropoff_datetime AS DATE) AS dropoff_date,
       CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       CAST(hour(t.tpep_dropoff_datetime) AS INTEGER) AS dropoff_time,
       t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.tolls_amount,
       t.total_amount, t.payment_type, pz.zone AS pickup_zone, dz.zone AS dropoff_zone
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.pulocationid = pz.location_id
LEFT JOIN taxi_zones dz ON t.dolocationid = dz.location_id
"""

CLEANED_TRIPS_SQL = f"""
SELECT * FROM ({ENRICHED_TRIPS_SQL}) e
WHERE total_amount > 0 AND trip_distance < 100 AND passenger_count < 5
  AND pickup_date >= DATE '2022-01-01' AND pickup_date < DATE '2022-08-01'
"""

_PROFILED = [("vendor_id", "vendorid"), ("pickup_time", "hour(tpep_pickup_datetime)"),
             ("dropoff_time", "hour(tpep_dropoff_datetime)"),
             ("passenger_count", "passenger_count"), ("trip_distance", "trip_distance"),
             ("fare_amount", "fare_amount"), ("tip_amount", "tip_amount"),
             ("tolls_amount", "tolls_amount"), ("total_amount", "total_amount"),
             ("payment_type", "payment_type")]

_CLEAN_PREDICATE = ("total_amount > 0 AND trip_distance < 100 AND passenger_count < 5 "
                    "AND CAST(tpep_pickup_datetime AS DATE) >= DATE '2022-01-01' "
                    "AND CAST(tpep_pickup_datetime AS DATE) < DATE '2022-08-01'")

TRIP_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(x) AS non_null,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value,
       max(x) AS max_value
FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM yellow_trips {where}) s"""
    for stage, where in (("raw", ""), ("cleaned", f"WHERE {_CLEAN_PREDICATE}"))
    for name, expr in _PROFILED)

FIRST_TRIPS_SQL = """
SELECT * FROM yellow_trips
ORDER BY tpep_pickup_datetime NULLS FIRST, vendorid NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
  passenger_count NULLS FIRST, trip_distance NULLS FIRST, ratecodeid NULLS FIRST,
  store_and_fwd_flag NULLS FIRST, pulocationid NULLS FIRST, dolocationid NULLS FIRST,
  payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
  tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
  total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST
LIMIT 20
"""

BOROUGH_FLOWS_SQL = """
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips,
       avg(t.total_amount) AS mean_total_amount, avg(t.trip_distance) AS mean_trip_distance
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.pulocationid = pz.location_id
LEFT JOIN taxi_zones dz ON t.dolocationid = dz.location_id
GROUP BY 1, 2
"""

HOURLY_ZONE_DEMAND_SQL = f"""
SELECT pulocationid, pickup_hour, trips, mean_total_amount,
       trips / sum(trips) OVER (PARTITION BY pulocationid) AS share
FROM (SELECT pulocationid, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
             count(*) AS trips, avg(total_amount) AS mean_total_amount
      FROM yellow_trips WHERE {_CLEAN_PREDICATE} GROUP BY 1, 2) g
"""

MONTHLY_TRIPS_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips
FROM yellow_trips GROUP BY 1 ORDER BY 1 DESC
"""

DAILY_TRIPS_SQL = f"SELECT pickup_date, count(*) AS trips FROM ({CLEANED_TRIPS_SQL}) c GROUP BY 1"

DAILY_WEEKDAY_TRIPS_SQL = f"""
SELECT pickup_date, dayname(pickup_date) AS day_of_week, count(*) AS trips
FROM ({CLEANED_TRIPS_SQL}) c GROUP BY 1, 2
"""

WEEKDAY_MEDIAN_TRIPS_SQL = f"""
SELECT day_of_week, median(CAST(trips AS DOUBLE)) AS median_trips,
       CAST(dayofweek(min(pickup_date)) AS INTEGER) AS sort_dow
FROM ({DAILY_WEEKDAY_TRIPS_SQL}) d GROUP BY day_of_week ORDER BY sort_dow
"""

PAYMENT_TYPE_STATS_SQL = f"""
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip'
            ELSE 'what is it' END AS payment_label,
       count(*) AS trips, avg(fare_amount) AS mean_fare_amount,
       stddev_samp(fare_amount) AS stdev_fare_amount
FROM ({CLEANED_TRIPS_SQL}) c GROUP BY payment_type
"""

OUT_OF_PERIOD_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time
FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) < DATE '2021-01-01'
"""

_PLAUSIBLE = ("total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 "
              "AND trip_distance < 500 AND passenger_count < {p} "
              "AND CAST(tpep_pickup_datetime AS DATE) >= DATE '{s}' "
              "AND CAST(tpep_pickup_datetime AS DATE) < DATE '{e}'")

DISTANCE_FARES_SQL = ("SELECT trip_distance, total_amount FROM yellow_trips WHERE "
                      + _PLAUSIBLE.format(p=5, s="2022-01-01", e="2022-08-01"))

FARE_FEATURES_SQL = """
SELECT passenger_count, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       trip_distance, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       dayname(tpep_pickup_datetime) AS day_of_week, total_amount
FROM yellow_trips WHERE """ + _PLAUSIBLE.format(p=4, s="2021-01-01", e="2021-08-01")

DISTANCE_FARE_LINE_SQL = f"""
SELECT count(*) AS rows, regr_slope(total_amount, trip_distance) AS slope,
       regr_intercept(total_amount, trip_distance) AS intercept
FROM ({DISTANCE_FARES_SQL}) f
"""

FARE_MODEL_METRICS_SQL = f"""
WITH f AS ({DISTANCE_FARES_SQL}),
line AS (SELECT regr_slope(total_amount, trip_distance) AS b,
                regr_intercept(total_amount, trip_distance) AS a, avg(total_amount) AS my FROM f)
SELECT count(*) AS rows,
       sqrt(avg(power(total_amount - (a + b * trip_distance), 2))) AS rmse,
       1 - sum(power(total_amount - (a + b * trip_distance), 2))
           / sum(power(total_amount - my, 2)) AS r2
FROM f, line
"""

QUOTE_FARES_SQL = f"""
WITH line AS ({DISTANCE_FARE_LINE_SQL})
SELECT d.trip_distance, line.intercept + line.slope * d.trip_distance AS prediction
FROM (VALUES (1.1::DOUBLE), (5.5::DOUBLE), (10.5::DOUBLE), (30.0::DOUBLE)) d(trip_distance), line
"""

BOROUGH_HOURLY_DEMAND_SQL = f"""
SELECT z.borough, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(t.total_amount) AS mean_total_amount
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.pulocationid = z.location_id
WHERE {_CLEAN_PREDICATE.replace('total_amount', 't.total_amount').replace('trip_distance', 't.trip_distance').replace('passenger_count', 't.passenger_count').replace('tpep_pickup_datetime', 't.tpep_pickup_datetime')}
GROUP BY 1, 2
"""

ZONE_PAIR_REVENUE_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS total_revenue,
       avg(total_amount) AS mean_total_amount
FROM yellow_trips WHERE {_CLEAN_PREDICATE} GROUP BY 1, 2
"""
