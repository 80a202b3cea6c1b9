"""Taxi trip operators: enrichment, cleaning, filters and demand reports.

Trip tables are the largest inputs, so every operator keeps its filters on
raw columns (they reach the Parquet scan), joins the fixed-size zone
dimension by broadcast, and aggregates before joining wherever the output is
per zone or borough: the join then touches a few thousand partial rows
instead of every trip, and a hot pickup zone costs nothing extra because
partial aggregation collapses it inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import (date_of, hour_of, in_date_range, month_start,
                                       sunday_first_index, weekday_name)
from civicflow.functions.labels import payment_label
from civicflow.sources.dimensions import broadcast_if_small

ENRICHED_COLUMNS = ["vendor_id", "pickup_date", "dropoff_date", "pickup_time",
                    "dropoff_time", "passenger_count", "trip_distance", "fare_amount",
                    "tip_amount", "tolls_amount", "total_amount", "payment_type",
                    "pickup_zone", "dropoff_zone"]

#: Default cleaning period and limits of the trip cleaning job.
CLEAN_START, CLEAN_END = "2022-01-01", "2022-08-01"


def zone_dimension(zones: DataFrame, attribute: str) -> DataFrame:
    """``(location_id, <attribute>)`` of the zone table, marked for broadcast when small.

    The size check runs once; both sides of a trip (pickup and drop-off)
    reuse the marked table, and the broadcast mark survives the renames.
    """
    z = zones.select(F.col("location_id").cast("bigint").alias("location_id"), F.col(attribute))
    return broadcast_if_small(z)


def side(dimension: DataFrame, attribute: str, prefix: str) -> DataFrame:
    """The dimension renamed for one side: ``<prefix>_id``, ``<prefix>_<attribute>``."""
    return dimension.select(F.col("location_id").alias(f"{prefix}_id"),
                            F.col(attribute).alias(f"{prefix}_{attribute}"))


def zone_lookup(zones: DataFrame, attribute: str, prefix: str) -> DataFrame:
    """``(<prefix>_id, <prefix>_<attribute>)`` from the zone dimension, broadcast."""
    return side(zone_dimension(zones, attribute), attribute, prefix)


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Flatten trips to dates, hours, amounts and pickup / drop-off zone names.

    Two left joins to the zone dimension: unmatched ids keep the trip with a
    NULL zone. Zone ids are unique, so the row count is unchanged.
    """
    names = zone_dimension(zones, "zone")
    pu, do = side(names, "zone", "pickup"), side(names, "zone", "dropoff")
    out = (trips
           .join(pu, trips["pulocationid"] == pu["pickup_id"], "left")
           .join(do, trips["dolocationid"] == do["dropoff_id"], "left"))
    return out.select(
        F.col("vendorid").alias("vendor_id"),
        date_of(F.col("tpep_pickup_datetime")).alias("pickup_date"),
        date_of(F.col("tpep_dropoff_datetime")).alias("dropoff_date"),
        hour_of(F.col("tpep_pickup_datetime")).alias("pickup_time"),
        hour_of(F.col("tpep_dropoff_datetime")).alias("dropoff_time"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount",
        "tolls_amount", "total_amount", "payment_type",
        F.col("pickup_zone"), F.col("dropoff_zone"))


def cleaning_condition(start=CLEAN_START, end=CLEAN_END, max_distance: float = 100.0,
                       passengers_below: float = 5):
    """Plausibility test of the cleaning job on raw trip columns.

    A NULL in any tested column drops the row (the predicate is then NULL).
    """
    return ((F.col("total_amount") > 0) & (F.col("trip_distance") < max_distance)
            & (F.col("passenger_count") < passengers_below)
            & in_date_range(F.col("tpep_pickup_datetime"), start, end))


def clean_raw_trips(trips: DataFrame, start=CLEAN_START, end=CLEAN_END) -> DataFrame:
    """Raw trip rows that pass the cleaning job's plausibility test."""
    return trips.where(cleaning_condition(start, end))


def clean_trips(trips: DataFrame, zones: DataFrame, start=CLEAN_START,
                end=CLEAN_END) -> DataFrame:
    """Enriched trips kept when plausible: the cleaning job's output rows.

    The filter is applied to the raw rows before the joins, which is the same
    result (left joins keep every trip) and lets the scan skip row groups.
    """
    return enrich_trips(clean_raw_trips(trips, start, end), zones)


def out_of_period(trips: DataFrame, before="2021-01-01") -> DataFrame:
    """Pickup date and hour of trips picked up before ``before``."""
    from civicflow.functions.dates import day_start
    return (trips.where(F.col("tpep_pickup_datetime") < day_start(before))
            .select(date_of(F.col("tpep_pickup_datetime")).alias("pickup_date"),
                    hour_of(F.col("tpep_pickup_datetime")).alias("pickup_time")))


def plausible_fare_condition(start, end, passengers_below: float):
    return ((F.col("total_amount") > 0) & (F.col("total_amount") < 5000)
            & (F.col("trip_distance") > 0) & (F.col("trip_distance") < 500)
            & (F.col("passenger_count") < passengers_below)
            & in_date_range(F.col("tpep_pickup_datetime"), start, end))


def distance_fares(trips: DataFrame, start="2022-01-01", end="2022-08-01",
                   passengers_below: float = 5) -> DataFrame:
    """Distance and total of plausible trips in ``[start, end)``."""
    return (trips.where(plausible_fare_condition(start, end, passengers_below))
            .select("trip_distance", "total_amount"))


FARE_FEATURE_COLUMNS = ["passenger_count", "pickup_location_id", "dropoff_location_id",
                        "trip_distance", "pickup_time", "day_of_week", "total_amount"]


def fare_features(trips: DataFrame, start="2021-01-01", end="2021-08-01",
                  passengers_below: float = 4, keep=()) -> DataFrame:
    """Model input rows: passengers, zones, distance, hour, weekday and total.

    ``keep`` names further columns, or expressions over the trips, to carry along.
    """
    ts = F.col("tpep_pickup_datetime")
    return (trips.where(plausible_fare_condition(start, end, passengers_below))
            .select("passenger_count",
                    F.col("pulocationid").alias("pickup_location_id"),
                    F.col("dolocationid").alias("dropoff_location_id"),
                    "trip_distance",
                    hour_of(ts).alias("pickup_time"),
                    weekday_name(date_of(ts)).alias("day_of_week"),
                    "total_amount", *keep))


def first_trips(trips: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` trips by pickup time, ties broken by every other column."""
    cols = ["tpep_pickup_datetime"] + [c for c in trips.columns if c != "tpep_pickup_datetime"]
    return trips.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Trips per pickup month, newest month first."""
    return (trips.groupBy(month_start(F.col("tpep_pickup_datetime")).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("month").desc()))


def daily_trips(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def daily_weekday_trips(cleaned: DataFrame) -> DataFrame:
    return (cleaned.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("pickup_date", weekday_name(F.col("pickup_date")).alias("day_of_week"),
                    "trips"))


def weekday_median(daily: DataFrame) -> DataFrame:
    """Exact median of daily counts per weekday, Sunday first.

    The input has one row per date, so it is bounded by the calendar.
    """
    return (daily.groupBy("day_of_week")
            .agg(F.median(F.col("trips").cast("double")).alias("median_trips"))
            .withColumn("sort_dow", sunday_first_index(F.col("day_of_week")).cast("int"))
            .orderBy("sort_dow"))


def payment_stats(cleaned: DataFrame) -> DataFrame:
    """Trips, mean and sample deviation of the fare per raw payment code."""
    return (cleaned.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("fare_amount").alias("mean_fare_amount"),
                 F.stddev_samp("fare_amount").alias("stdev_fare_amount"))
            .select("payment_type", payment_label(F.col("payment_type")).alias("payment_label"),
                    "trips", "mean_fare_amount", "stdev_fare_amount"))


PROFILE_COLUMNS = ["vendor_id", "pickup_time", "dropoff_time", "passenger_count",
                   "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
                   "total_amount", "payment_type"]

def profile_source(name: str):
    """Raw-table expression of a profiled enriched column."""
    if name == "vendor_id":
        return F.col("vendorid")
    if name == "pickup_time":
        return hour_of(F.col("tpep_pickup_datetime"))
    if name == "dropoff_time":
        return hour_of(F.col("tpep_dropoff_datetime"))
    return F.col(name)


def profile_stages(trips: DataFrame, stages: dict) -> DataFrame:
    """Non-null count, mean, sample deviation, min and max per stage and column.

    ``stages`` maps a stage name to a row predicate (``None`` = all rows).
    Every statistic of every stage is computed in a single scan with
    conditional aggregates, then turned into long form.
    """
    aggs = []
    for s_idx, (stage, cond) in enumerate(stages.items()):
        for c_idx, name in enumerate(PROFILE_COLUMNS):
            x = profile_source(name).cast("double")
            if cond is not None:
                x = F.when(cond, x)
            tag = f"s{s_idx}_c{c_idx}"
            aggs += [F.count(x).alias(f"{tag}_n"), F.avg(x).alias(f"{tag}_mean"),
                     F.stddev_samp(x).alias(f"{tag}_sd"), F.min(x).alias(f"{tag}_min"),
                     F.max(x).alias(f"{tag}_max")]
    wide = trips.agg(*aggs)
    entries = []
    for s_idx, stage in enumerate(stages):
        for c_idx, name in enumerate(PROFILE_COLUMNS):
            tag = f"s{s_idx}_c{c_idx}"
            entries.append(F.struct(
                F.lit(stage).alias("stage"), F.lit(name).alias("column_name"),
                F.col(f"{tag}_n").alias("non_null"), F.col(f"{tag}_mean").alias("mean_value"),
                F.col(f"{tag}_sd").alias("stddev_value"), F.col(f"{tag}_min").alias("min_value"),
                F.col(f"{tag}_max").alias("max_value")))
    return wide.select(F.inline(F.array(*entries)))


def trip_profile(trips: DataFrame, start=CLEAN_START, end=CLEAN_END) -> DataFrame:
    """Profile of the raw trips and of the cleaned trips, one scan.

    Profiled columns come from the trip table alone (zone names are not
    profiled), and the zone joins keep every row, so no join is needed.
    """
    return profile_stages(trips, {"raw": None, "cleaned": cleaning_condition(start, end)})


def _borough_of(zones: DataFrame, prefix: str) -> DataFrame:
    return zone_lookup(zones, "borough", prefix)


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean total and mean distance per pickup and drop-off borough.

    Aggregates per zone pair first (at most a few hundred thousand groups),
    then maps zones to boroughs and combines the partial sums.
    """
    pairs = (trips.groupBy("pulocationid", "dolocationid")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("total_amount").alias("sum_total"),
                  F.count("total_amount").alias("n_total"),
                  F.sum("trip_distance").alias("sum_distance"),
                  F.count("trip_distance").alias("n_distance")))
    boroughs = zone_dimension(zones, "borough")
    pu, do = side(boroughs, "borough", "pickup"), side(boroughs, "borough", "dropoff")
    joined = (pairs.join(pu, pairs["pulocationid"] == pu["pickup_id"], "left")
              .join(do, pairs["dolocationid"] == do["dropoff_id"], "left"))
    return (joined.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("n").alias("trips"),
                 (F.sum("sum_total") / F.sum("n_total")).alias("mean_total_amount"),
                 (F.sum("sum_distance") / F.sum("n_distance")).alias("mean_trip_distance")))


def hourly_zone_demand(trips: DataFrame, start=CLEAN_START, end=CLEAN_END) -> DataFrame:
    """Cleaned trips per pickup zone and hour, mean total, share of the zone."""
    per_hour = (clean_raw_trips(trips, start, end)
                .groupBy("pulocationid", hour_of(F.col("tpep_pickup_datetime")).alias("pickup_hour"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.avg("total_amount").alias("mean_total_amount")))
    zone_total = F.sum("trips").over(Window.partitionBy("pulocationid"))
    return per_hour.withColumn("share", F.col("trips") / zone_total)


def approx_fare_quantiles(trips: DataFrame, start=CLEAN_START, end=CLEAN_END,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of totals per payment code.

    ``percentile_approx`` keeps a bounded sketch per group and task, so a huge
    group costs memory proportional to ``accuracy``, not to its size; each
    answer is an actual total whose rank is within ``1/accuracy`` of the ideal.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (clean_raw_trips(trips, start, end).groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("payment_type", "trips", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def borough_hourly_demand(trips: DataFrame, zones: DataFrame, start=CLEAN_START,
                          end=CLEAN_END) -> DataFrame:
    """Cleaned trips and mean total per pickup borough and hour of day.

    Counted per pickup zone and hour first, then mapped to boroughs; trips
    from zones missing in the zone table form a NULL borough.
    """
    per_zone = (clean_raw_trips(trips, start, end)
                .groupBy("pulocationid", hour_of(F.col("tpep_pickup_datetime")).alias("pickup_hour"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")))
    pu = _borough_of(zones, "pickup")
    return (per_zone.join(pu, per_zone["pulocationid"] == pu["pickup_id"], "left")
            .groupBy(F.col("pickup_borough").alias("borough"), "pickup_hour")
            .agg(F.sum("n").alias("trips"), (F.sum("s") / F.sum("n")).alias("mean_total_amount")))


def zone_pair_revenue(trips: DataFrame, start=CLEAN_START, end=CLEAN_END) -> DataFrame:
    """Cleaned trips, total and mean fare per pickup and drop-off zone pair.

    Partial aggregation per task keeps a hot corridor (or a hot pickup zone)
    from concentrating rows before the shuffle.
    """
    return (clean_raw_trips(trips, start, end)
            .groupBy("pulocationid", "dolocationid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.avg("total_amount").alias("mean_total_amount")))
