"""Metering: validation, ledger, alerts and rollups against reference SQL;
stream equals batch, and replays or restarts add nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.operators import metering as ops
from civicflow.plans import metering as plans
from civicflow.sources.feeds import FeedSource
from civicflow.streaming.meter import MeterOutputs, run_meter_stream
from tests.conftest import assert_same, rows_of, sql_rows

CASES = [
    ("meter_rejects", plans.METER_REJECTS_SQL),
    ("usage_alert_flags", plans.USAGE_ALERT_FLAGS_SQL),
    ("monthly_carbon", plans.MONTHLY_CARBON_SQL),
    ("ledger_by_home", plans.LEDGER_BY_HOME_SQL),
    ("building_carbon_monthly", plans.BUILDING_CARBON_MONTHLY_SQL),
    ("household_yearly_usage", plans.HOUSEHOLD_YEARLY_USAGE_SQL),
    ("household_ids", plans.HOUSEHOLD_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same(getattr(plans, name)(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, sql):
    assert_same(getattr(plans, name)(spark, odd_dir), odd_dir, sql)


def _feed(spark, values):
    rows = [(0, i, dt.datetime(2024, 1, 1), "energy-data-topic", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, value string")


def _msg(**kw):
    """A reading message made up for the tests (fields overridable, "ABSENT" drops one)."""
    import json
    base = dict(household_id=1, building_number=1901, floor=1, unit=1, year=2023, month=1,
                power=300, water=50, heating=800)
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v != "ABSENT"})


def test_fixture_cases(spark):
    # made-up messages, including deliberately cut and malformed text
    feed = _feed(spark, [
        _msg(power=500, water=10, heating=100),     # alert on power
        _msg(power=499, heating=1199, water=9999),  # no alert
        _msg(power=200, heating=1200),              # alert on heating
        _msg(power=600, heating=1300),              # both: one alert
        _msg(heating=None),                         # missing
        _msg(month=13),                             # bad month
        _msg(heating="1125"),                       # measure as a JSON string
        _msg(month=1.5),                            # fractional month
        _msg(household_id="7"),                     # id as a string
        '{"household_id": 247, "buil',              # cut short
        "",                                         # empty
        "[1, 2]",                                   # other JSON
        _msg(power="ABSENT"),                       # missing key
        _msg(household_id="ABSENT", power=597.5),   # absent id is fine
    ])
    reasons = {r["kafka_offset"]: r["reason"] for r in ops.rejected_rows(feed).collect()}
    assert reasons == {4: "missing", 5: "bad_month", 6: "bad_type", 7: "bad_type", 8: "bad_type",
                       9: "malformed", 10: "malformed", 11: "malformed", 12: "missing"}
    readings = ops.accepted_readings(feed)
    flags = {r["kafka_offset"]: r["energy_alert"] for r in ops.usage_flags(readings).collect()}
    assert flags == {0: True, 1: False, 2: True, 3: True, 13: True}
    ledger = {(r["kafka_offset"], r["energy_type"]): r for r in ops.carbon_ledger(readings).collect()}
    assert len(ledger) == 15
    assert ledger[(0, "전력")]["emission"] == pytest.approx(237.35)
    assert ledger[(0, "수도")]["emission"] == pytest.approx(4.49)
    assert ledger[(0, "난방")]["emission"] == pytest.approx(20.2)
    assert ledger[(0, "전력")]["usage_date"] == dt.date(2023, 1, 1)
    msgs = {r["kafka_offset"]: r["message"] for r in ops.usage_alerts(readings).collect()}
    assert msgs[0] == "주의! 1번 가구에서 전력 사용량(500.0) 또는 난방 사용량(100.0)이 기준치를 초과했습니다."
    assert msgs[13] == "주의! None번 가구에서 전력 사용량(597.5) 또는 난방 사용량(800.0)이 기준치를 초과했습니다."


def test_same_reading_twice_gives_six_rows(spark):
    feed = _feed(spark, [_msg(), _msg()])
    assert ops.carbon_ledger(ops.accepted_readings(feed)).count() == 6


def test_household_ids_layout(spark):
    buildings = spark.createDataFrame(
        [(i, 1900 + i, 20, 4 if i < 11 else 2) for i in range(1, 12)],
        "building_id long, building_number int, floors int, units_per_floor int")
    feed = _feed(spark, [_msg(building_number=1901, floor=1, unit=1),
                         _msg(building_number=1902, floor=1, unit=1),
                         _msg(building_number=1911, floor=20, unit=2),
                         _msg(building_number=1911, floor=21, unit=1)])
    got = {(r[0], r[1], r[2]): r[3] for r in ops.household_ids(ops.accepted_readings(feed), buildings).collect()}
    assert got == {(1901, 1, 1): 1, (1902, 1, 1): 81, (1911, 20, 2): 840, (1911, 21, 1): None}


def test_reading_messages_round_trip(spark, sf_dir):
    import json
    got = {(r[0], r[1]): json.loads(r[2]) for r in plans.reading_messages(spark, sf_dir).collect()}
    want = {(r[0], r[1]): r for r in sql_rows(sf_dir, plans.METER_READINGS_SQL)}
    assert set(got) == set(want)
    names = ["household_id", "building_number", "floor", "unit", "year", "month", "power", "water", "heating"]
    for k, msg in got.items():
        assert list(msg) == names
        assert [msg[n] for n in names] == list(want[k][3:7]) + list(want[k][7:9]) + list(want[k][10:13])


def test_approx_households_within_five_percent(spark, sf_dir):
    exact = {r[0]: r for r in sql_rows(sf_dir, plans.APPROX_MONTHLY_HOUSEHOLDS_EXACT_SQL)}
    for r in plans.approx_monthly_households(spark, sf_dir).collect():
        e = exact[r["usage_date"]]
        assert abs(r["households_estimate"] - e[1]) <= 0.05 * e[1]
        assert r["readings"] == e[2]


def test_sender_errors_are_logged_and_skipped(spark, tmp_path):
    from civicflow.streaming.meter import MeterBatchHandler

    def broken(text):
        raise RuntimeError("chat service down")

    outputs = MeterOutputs.under(str(tmp_path / "err"))
    MeterBatchHandler(outputs, broken)(_feed(spark, [_msg(power=600), _msg(power=700)]), 0)
    statuses = [r["status"] for r in spark.read.parquet(outputs.deliveries).collect()]
    assert statuses == ["failed", "failed"]
    assert spark.read.parquet(outputs.ledger).count() == 6


def test_alert_stream_matches_sql(spark, sf_dir):
    assert_same(plans.meter_alert_stream(spark, sf_dir), sf_dir, plans.METER_ALERTS_SQL)


def test_rollups_from_readings_equal_rollups_from_ledger(spark, sf_dir):
    from civicflow.sources.tables import read_table
    r = plans.readings(spark, sf_dir)
    assert rows_of(ops.monthly_carbon_from_readings(r)) == rows_of(ops.monthly_carbon(ops.carbon_ledger(r)))
    hh, b = read_table(spark, sf_dir, "households"), read_table(spark, sf_dir, "buildings")
    assert (rows_of(ops.building_carbon_from_readings(r, hh, b))
            == rows_of(ops.building_carbon_monthly(ops.ledger_by_home(ops.carbon_ledger(r), hh, b))))


def test_out_of_range_integers_do_not_stop_the_job(spark):
    # made-up readings with integers far beyond 32 bits
    feed = _feed(spark, [_msg(year=99999999999), _msg(building_number=1901, floor=2 ** 40, unit=1)])
    readings = ops.accepted_readings(feed)
    assert readings.count() == 2
    assert ops.carbon_ledger(readings).count() == 6
    buildings = spark.createDataFrame([(1, 1901, 20, 4)], "building_id long, building_number int, floors int, units_per_floor int")
    rows = ops.household_ids(readings, buildings).collect()
    assert all(r["derived_id"] is None or r["derived_id"] == 1 for r in rows)


def test_feed_landed_as_a_dataset_folder(spark, sf_dir, tmp_path):
    """A feed written by Spark (a folder of part files) reads like a single landed file."""
    from civicflow.sources.feeds import read_feed
    folder = tmp_path / "tables"
    spark.read.parquet(f"{sf_dir}/meter_feed.parquet").repartition(3).write.parquet(str(folder / "meter_feed.parquet"))
    outputs = MeterOutputs.under(str(tmp_path / "out"), alerts=False, monthly=False)
    run_meter_stream(spark, FeedSource.landed(str(folder), "meter_feed"), outputs, str(tmp_path / "ck"))
    ledger = spark.read.parquet(outputs.ledger).select(*plans.LEDGER_COLUMNS)
    assert_same(ledger, sf_dir, plans.METER_LEDGER_SQL)
    assert read_feed(spark, FeedSource.landed(str(folder), "meter_feed")).count() == \
        spark.read.parquet(f"{sf_dir}/meter_feed.parquet").count()


def test_streams_finish_when_every_reading_is_refused(spark, tmp_path):
    # a made-up feed with nothing but broken text
    _feed(spark, ["{", "[]"]).write.parquet(str(tmp_path / "meter_feed.parquet"))
    for query in (plans.meter_ledger_stream, plans.meter_alert_stream, plans.meter_monthly_usage_stream):
        df = query(spark, str(tmp_path))
        assert df.count() == 0 and "usage_date" in df.columns


def test_monthly_stream_keeps_readings_outside_the_calendar(spark, tmp_path):
    _feed(spark, [_msg(year=0), _msg(year=0, household_id=2), _msg()]).write.parquet(str(tmp_path / "meter_feed.parquet"))
    got = rows_of(plans.meter_monthly_usage_stream(spark, str(tmp_path)))
    assert len(got) == 6 and got == rows_of(plans.monthly_carbon(spark, str(tmp_path)))
