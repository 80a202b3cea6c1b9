"""Trip queries against their reference SQL, plus edge cases and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.operators import trips as ops
from civicflow.plans import trips as plans
from civicflow.sources.tables import YELLOW_TRIP_COLUMNS
from tests.conftest import assert_same

CASES = [
    ("enrich_trips", plans.ENRICHED_TRIPS_SQL),
    ("trip_profile", plans.TRIP_PROFILE_SQL),
    ("first_trips", plans.FIRST_TRIPS_SQL),
    ("borough_flows", plans.BOROUGH_FLOWS_SQL),
    ("hourly_zone_demand", plans.HOURLY_ZONE_DEMAND_SQL),
    ("monthly_trips", plans.MONTHLY_TRIPS_SQL),
    ("daily_trips", plans.DAILY_TRIPS_SQL),
    ("daily_weekday_trips", plans.DAILY_WEEKDAY_TRIPS_SQL),
    ("weekday_median_trips", plans.WEEKDAY_MEDIAN_TRIPS_SQL),
    ("payment_type_stats", plans.PAYMENT_TYPE_STATS_SQL),
    ("out_of_period_trips", plans.OUT_OF_PERIOD_TRIPS_SQL),
    ("distance_fares", plans.DISTANCE_FARES_SQL),
    ("fare_features", plans.FARE_FEATURES_SQL),
    ("distance_fare_line", plans.DISTANCE_FARE_LINE_SQL),
    ("fare_model_metrics", plans.FARE_MODEL_METRICS_SQL),
    ("quote_fares", plans.QUOTE_FARES_SQL),
    ("trip_cleaning_job", plans.CLEANED_TRIPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same(getattr(plans, name)(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_odd_tables(spark, odd_dir, name, sql):
    assert_same(getattr(plans, name)(spark, odd_dir), odd_dir, sql)


def _trip(**kw):
    """A trip row made up for the tests; keyword arguments override fields."""
    base = dict(vendorid=1, tpep_pickup_datetime=dt.datetime(2022, 3, 1, 8, 30),
                tpep_dropoff_datetime=dt.datetime(2022, 3, 1, 8, 50), passenger_count=1.0,
                trip_distance=2.0, ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=1,
                dolocationid=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5,
                tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.3, total_amount=12.0,
                congestion_surcharge=0.0, airport_fee=0.0)
    base.update(kw)
    return tuple(base[n] for n, _ in YELLOW_TRIP_COLUMNS)


def _trips(spark, rows):
    schema = ", ".join(f"{n} {t}" for n, t in YELLOW_TRIP_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_cleaning_edge_cases(spark):
    rows = [
        _trip(total_amount=-2567.8),                 # refund: dropped
        _trip(trip_distance=357192.65),              # odometer error: dropped
        _trip(passenger_count=9.0),                  # dropped
        _trip(tpep_pickup_datetime=dt.datetime(2001, 1, 1)),  # broken clock: dropped
        _trip(total_amount=401095.62),               # kept by cleaning, dropped by fare filter
        _trip(trip_distance=0.0),                    # kept by cleaning, dropped by fare filter
        _trip(trip_distance=100.0),                  # dropped by cleaning, kept by fare filter
        _trip(passenger_count=None),                 # NULL: dropped everywhere
        _trip(tpep_pickup_datetime=dt.datetime(2022, 8, 1, 0, 0)),  # end date: dropped
        _trip(passenger_count=4.0),                  # kept by both, dropped by feature default
    ]
    trips = _trips(spark, rows)
    kept = ops.clean_raw_trips(trips).select("total_amount", "trip_distance").collect()
    assert sorted((r[0], r[1]) for r in kept) == [(12.0, 0.0), (12.0, 2.0), (401095.62, 2.0)]
    fares = ops.distance_fares(trips).collect()
    assert sorted((r[0], r[1]) for r in fares) == [(2.0, 12.0), (100.0, 12.0)]
    shifted = trips.withColumn("tpep_pickup_datetime",
                               F.col("tpep_pickup_datetime") - F.expr("INTERVAL 365 DAYS"))
    assert ops.fare_features(shifted).count() == 1


def test_unknown_zone_keeps_trip_with_null_name(spark):
    zones = spark.createDataFrame([(1, "A", "Z1", "s")], "location_id int, borough string, zone string, service_zone string")
    out = ops.enrich_trips(_trips(spark, [_trip(pulocationid=266, dolocationid=1)]), zones).first()
    assert out["pickup_zone"] is None and out["dropoff_zone"] == "Z1"


def test_weekday_median_even_count(spark):
    daily = spark.createDataFrame(
        [(dt.date(2022, 1, 3 + 7 * i), "Monday", n) for i, n in enumerate([1, 2, 3, 4])],
        "pickup_date date, day_of_week string, trips long")
    row = ops.weekday_median(daily).first()
    assert row["median_trips"] == 2.5 and row["sort_dow"] == 1


def test_payment_codes_share_fallback_label(spark):
    cleaned = spark.createDataFrame([(0, 5.0), (7, 6.0), (7, 8.0)], "payment_type long, fare_amount double")
    out = {r["payment_type"]: r for r in ops.payment_stats(cleaned).collect()}
    assert out[0]["payment_label"] == out[7]["payment_label"] == "what is it"
    assert out[0]["stdev_fare_amount"] is None


def test_quantiles_are_actual_values_near_rank(spark, sf_dir):
    import math
    got = {r["payment_type"]: r for r in plans.approx_fare_quantiles(spark, sf_dir).collect()}
    cleaned = ops.clean_raw_trips(plans.read_yellow_trips(spark, sf_dir))
    for code, row in got.items():
        values = sorted(r[0] for r in cleaned.where(F.col("payment_type").eqNullSafe(code))
                        .select("total_amount").collect())
        n = len(values)
        assert row["trips"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ideal = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - ideal) for r in ranks) <= 0.01 * n + 1


def test_filters_reach_the_scan(spark, sf_dir):
    plan = plans.cleaned_trips(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan


def test_cleaning_job_rejects_wrong_schema(spark, tmp_path):
    from civicflow.sources.tables import check_columns
    bad = spark.createDataFrame([(1,)], "vendorid string")
    with pytest.raises(ValueError):
        check_columns(bad, YELLOW_TRIP_COLUMNS, "yellow_trips")


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Seoul"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        for name, sql in CASES:
            if name in ("trip_cleaning_job",):
                continue
            assert_same(getattr(plans, name)(spark, sf_dir), sf_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
