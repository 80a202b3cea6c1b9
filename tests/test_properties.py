"""Laws that hold for any input: generated messages and repartitioned tables."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.operators import metering
from civicflow.plans import trips as trip_plans
from tests.conftest import rows_of

# Field values of every JSON type, including wrong ones, made up for these tests.
json_value = st.one_of(st.none(), st.integers(-5, 3000), st.floats(-10, 3000, allow_nan=False),
                       st.text(max_size=4), st.booleans(), st.just([1, 2]))


@st.composite
def reading_text(draw):
    keys = ["household_id", "year", "month", "power", "water", "heating", "building_number"]
    body = {}
    for k in keys:
        choice = draw(st.integers(0, 9))
        if choice == 0:
            continue                                    # key absent
        if choice < 7:
            body[k] = draw(st.integers(0, 13) if k == "month" else st.integers(1, 2500))
        else:
            body[k] = draw(json_value)
    text = json.dumps(body)
    cut = draw(st.integers(0, 12))
    return text[: len(text) - cut] if cut > 9 else text  # sometimes cut short


def _feed(spark, values):
    rows = [(i % 3, i, dt.datetime(2024, 1, 1), "t", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, value string")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading_text(), min_size=1, max_size=60))
def test_every_reading_is_accepted_or_rejected_never_both(spark, texts):
    feed = _feed(spark, texts + texts[:5])                     # and some copies at new offsets
    accepted = metering.accepted_readings(feed)
    rejected = metering.rejected_rows(feed)
    acc = {(r[0], r[1]) for r in accepted.select(*metering.KEY).collect()}
    rej = {(r[0], r[1]) for r in rejected.select(*metering.KEY).collect()}
    assert not acc & rej
    assert acc | rej == {(r[0], r[1]) for r in feed.select(*metering.KEY).collect()}
    ledger = metering.carbon_ledger(accepted)
    assert ledger.count() == 3 * len(acc)
    for r in accepted.collect():
        assert r["power"] is not None and r["water"] is not None and r["heating"] is not None
        assert 1 <= r["month"] <= 12


payment_text = st.one_of(
    st.builds(lambda t, a, to: json.dumps({"PAYMENT_TYPE": t, "AMOUNT": a, "TO": to}),
              st.sampled_from(["VISA", "MASTERCARD", "BITCOIN", "bitcoin", "AMEX", None, 5]),
              json_value, json_value),
    st.builds(lambda a: json.dumps({"AMOUNT": a}), json_value),
    st.text(max_size=8))


def test_repartitioning_changes_no_result(spark, sf_dir):
    from civicflow.operators import trips as ops
    from civicflow.sources.tables import read_table, read_yellow_trips
    trips = read_yellow_trips(spark, sf_dir)
    zones = read_table(spark, sf_dir, "taxi_zones")
    for shuffled in (trips.repartition(13), trips.repartition(3, "payment_type")):
        assert rows_of(ops.borough_flows(shuffled, zones)) == rows_of(ops.borough_flows(trips, zones))
        assert rows_of(ops.payment_stats(ops.clean_trips(shuffled, zones))) == \
            rows_of(ops.payment_stats(ops.clean_trips(trips, zones)))
    assert rows_of(trip_plans.first_trips(spark, sf_dir)) == rows_of(ops.first_trips(trips.repartition(7)))


def python_reason(text):
    """Reject reason of a reading, decided in plain Python."""
    try:
        body = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(body, dict):
        return "malformed"
    required = ["year", "month", "power", "water", "heating"]
    if any(body.get(k) is None for k in required):
        return "missing"

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    def is_num(v):
        return is_int(v) or isinstance(v, float)

    if (not is_int(body["year"]) or not is_int(body["month"])
            or not all(is_num(body[k]) for k in ("power", "water", "heating"))
            or (body.get("household_id") is not None and not is_int(body["household_id"]))):
        return "bad_type"
    if not 1 <= body["month"] <= 12:
        return "bad_month"
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading_text(), min_size=1, max_size=80))
def test_reject_reasons_match_python(spark, texts):
    feed = _feed(spark, texts)
    got = {r["kafka_offset"]: r["reason"] for r in
           metering.validate_readings(feed).select("kafka_offset", "reason").collect()}
    assert got == {i: python_reason(t) for i, t in enumerate(texts)}
