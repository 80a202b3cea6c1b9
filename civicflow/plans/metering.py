"""Metering queries: the carbon ledger stream, rejects, alerts and rollups."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import metering as ops
from civicflow.operators import missing_readings as missing
from civicflow.operators import usage_forecast as usage
from civicflow.session import checkpointed, run_folder
from civicflow.sources.feeds import FeedSource, TopicSink, publish, read_feed
from civicflow.sources.tables import read_table
from civicflow.streaming.batches import stored_rows
from civicflow.streaming.meter import MONTHLY_SCHEMA, MeterOutputs, run_meter_stream
from civicflow.streaming.offset_runs import OffsetRuns, delivery_audit

LEDGER_COLUMNS = ["kafka_partition", "kafka_offset", "household_id", "energy_type",
                  "usage_date", "amount", "emission"]
LEDGER_SCHEMA = ("kafka_partition int, kafka_offset bigint, household_id bigint, energy_type string, "
                 "usage_date date, amount double, emission double")
ALERT_SCHEMA = ("kafka_partition int, kafka_offset bigint, household_id bigint, usage_date date, "
                "power double, heating double, message string")


def meter_source(folder: str) -> FeedSource:
    """The meter feed landed as ``meter_feed.parquet`` in ``folder``."""
    return FeedSource.landed(folder, "meter_feed")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted readings of the whole landed feed (batch)."""
    return ops.accepted_readings(read_feed(spark, meter_source(folder)))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon ledger of the whole feed, computed as a batch."""
    return ops.carbon_ledger(readings(spark, folder))


def run_stream(spark: SparkSession, folder: str, alerts: bool = True, monthly: bool = True,
               sender: Callable | None = None) -> MeterOutputs:
    """Drain the meter feed through the stream into a fresh run folder.

    New alerts go to ``sender``; without one they stay in the outbox, undelivered.
    """
    root = run_folder(spark, "meter_stream")
    outputs = MeterOutputs.under(root, alerts=alerts, monthly=monthly)
    return run_meter_stream(spark, meter_source(folder), outputs, f"{root}/checkpoint", sender)


def meter_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The carbon ledger produced by the meter stream."""
    outputs = run_stream(spark, folder, alerts=False, monthly=False)
    return stored_rows(spark, outputs.ledger, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def meter_alert_stream(spark: SparkSession, folder: str, sender: Callable | None = None) -> DataFrame:
    """The alert outbox produced by the meter stream; ``sender`` gets each new alert's text."""
    outputs = run_stream(spark, folder, alerts=True, monthly=False, sender=sender)
    return stored_rows(spark, outputs.outbox, ALERT_SCHEMA).select(
        "kafka_partition", "kafka_offset", "household_id", "usage_date", "power", "heating",
        "message")


def meter_monthly_usage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly carbon table maintained by the meter stream."""
    outputs = run_stream(spark, folder, alerts=False, monthly=True)
    return stored_rows(spark, outputs.monthly, MONTHLY_SCHEMA).select(
        "usage_date", "energy_type", "ledger_rows", "households", "total_amount",
        "total_emission")


def meter_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets that the meter stream took in, and how many are missing between them."""
    outputs = run_stream(spark, folder, alerts=False, monthly=False)
    return delivery_audit(OffsetRuns(outputs.offsets).current(spark))


def meter_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows the ledger refuses, one reason each."""
    return ops.rejected_rows(read_feed(spark, meter_source(folder)))


def missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Months for which a registered flat has no usable reading, to check its meter."""
    messages = checkpointed(missing.reported_months(read_feed(spark, meter_source(folder))))
    return missing.missing_months(messages, read_table(spark, folder, "households"), read_table(spark, folder, "buildings"))


def usage_alert_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted reading with its alert flag."""
    return ops.usage_flags(readings(spark, folder))


def household_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense household ids from building layout for every reported flat."""
    return ops.household_ids(readings(spark, folder), read_table(spark, folder, "buildings"))


def ledger_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with building number, floor and unit of their household."""
    return ops.ledger_by_home(ledger(spark, folder), read_table(spark, folder, "households"),
                              read_table(spark, folder, "buildings"))


def monthly_carbon(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and emission per month and energy type."""
    return ops.monthly_carbon_from_readings(readings(spark, folder))


def building_carbon_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and emission per building, month and energy type."""
    return ops.building_carbon_from_readings(readings(spark, folder),
                                             read_table(spark, folder, "households"),
                                             read_table(spark, folder, "buildings"))


def household_yearly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per household and year: measures, emissions, months, alerting readings."""
    return ops.household_yearly_usage(readings(spark, folder))


def annual_carbon_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon statement per building and year, each flat's month counted once."""
    return ops.annual_statement(readings(spark, folder), read_table(spark, folder, "households"),
                                read_table(spark, folder, "buildings"))


def run_usage_forecast(spark: SparkSession, folder: str, out_dir: str,
                       start: datetime.date = datetime.date(2023, 1, 1)) -> DataFrame:
    """Fit the usage model on months before ``start``, save it, and forecast with the saved model."""
    (usage.monthly_amounts(ops.latest_readings(readings(spark, folder)))
     .write.mode("overwrite").parquet(f"{out_dir}/amounts"))
    amounts = spark.read.parquet(f"{out_dir}/amounts")
    history = amounts.where(F.col("number") < usage.month_number(start))
    usage.fit_profile(history).write.mode("overwrite").parquet(f"{out_dir}/model/profile")
    profile = spark.read.parquet(f"{out_dir}/model/profile")
    usage.fit_levels(history, profile).write.mode("overwrite").parquet(f"{out_dir}/model/levels")
    levels = spark.read.parquet(f"{out_dir}/model/levels")
    return usage.with_reported(usage.forecast(levels, profile, start), amounts, start)


def usage_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's usage forecast for 2023, beside what it reported then and a year before."""
    return run_usage_forecast(spark, folder, run_folder(spark, "usage_forecast"))


def approx_monthly_households(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of households per month, with exact reading counts."""
    return ops.approx_monthly_households(readings(spark, folder))


def meter_spike_readings(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Readings above ``factor`` times the household's approximate median of a measure."""
    return ops.spike_readings(readings(spark, folder), factor)


def household_building_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's usage against its building's approximate median for the month and type."""
    return ops.building_benchmark(ledger_by_home(spark, folder))


def late_reading_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, late readings and the largest lag per usage month."""
    return ops.late_reading_lag(readings(spark, folder))


#: Topic receiving the re-encoded readings.
CLEAN_READINGS_TOPIC = "energy-readings-clean"


def publish_reading_messages(spark: SparkSession, folder: str, sink: TopicSink,
                             topic: str = CLEAN_READINGS_TOPIC) -> None:
    """Publish every accepted reading's clean message to ``topic``."""
    msgs = ops.reading_messages(readings(spark, folder))
    publish(msgs.select("kafka_partition", "kafka_offset", F.lit(topic).alias("topic"),
                        F.col("message").alias("value")), sink)


def reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean messages to a topic, then read them back from it."""
    sink = TopicSink("files", f"{run_folder(spark, 'reading_messages')}/topics")
    publish_reading_messages(spark, folder, sink)
    back = read_feed(spark, FeedSource("files", sink.topic_folder(CLEAN_READINGS_TOPIC),
                                       options={"recursiveFileLookup": "true"}))
    return back.select("kafka_partition", "kafka_offset", F.col("value").alias("message"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written independently with DuckDB's JSON functions.

METER_VALIDATED_SQL = """
WITH feed AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM meter_feed),
v AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
      FROM feed),
t AS (SELECT *, json_type(j, '$.year') AS ty, json_type(j, '$.month') AS tm,
             json_type(j, '$.power') AS tp, json_type(j, '$.water') AS tw,
             json_type(j, '$.heating') AS th, json_type(j, '$.household_id') AS thh FROM v)
SELECT *,
  CASE WHEN j IS NULL THEN 'malformed'
       WHEN coalesce(ty, 'NULL') = 'NULL' OR coalesce(tm, 'NULL') = 'NULL'
         OR coalesce(tp, 'NULL') = 'NULL' OR coalesce(tw, 'NULL') = 'NULL'
         OR coalesce(th, 'NULL') = 'NULL' THEN 'missing'
       WHEN ty NOT IN ('BIGINT', 'UBIGINT') OR tm NOT IN ('BIGINT', 'UBIGINT')
         OR tp NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR tw NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR th NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR (thh IS NOT NULL AND thh <> 'NULL' AND thh NOT IN ('BIGINT', 'UBIGINT')) THEN 'bad_type'
       WHEN CAST(j ->> '$.month' AS BIGINT) NOT BETWEEN 1 AND 12 THEN 'bad_month'
  END AS reason
FROM t
"""

METER_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts,
       CASE WHEN thh IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.household_id' AS BIGINT) END AS household_id,
       CASE WHEN json_type(j, '$.building_number') IN ('BIGINT', 'UBIGINT')
            THEN CAST(j ->> '$.building_number' AS BIGINT) END AS building_number,
       CASE WHEN json_type(j, '$.floor') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.floor' AS BIGINT) END AS floor,
       CASE WHEN json_type(j, '$.unit') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.unit' AS BIGINT) END AS unit,
       CAST(j ->> '$.year' AS INTEGER) AS year, CAST(j ->> '$.month' AS INTEGER) AS month,
       make_date(CAST(j ->> '$.year' AS INTEGER), CAST(j ->> '$.month' AS INTEGER), 1) AS usage_date,
       CAST(j ->> '$.power' AS DOUBLE) AS power, CAST(j ->> '$.water' AS DOUBLE) AS water,
       CAST(j ->> '$.heating' AS DOUBLE) AS heating
FROM ({METER_VALIDATED_SQL}) x WHERE reason IS NULL
"""

METER_LEDGER_SQL = f"""
WITH r AS ({METER_READINGS_SQL})
SELECT kafka_partition, kafka_offset, household_id, '전력' AS energy_type, usage_date,
       power AS amount, power * 0.4747 AS emission FROM r
UNION ALL SELECT kafka_partition, kafka_offset, household_id, '수도', usage_date, water, water * 0.449 FROM r
UNION ALL SELECT kafka_partition, kafka_offset, household_id, '난방', usage_date, heating, heating * 0.202 FROM r
"""

METER_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, reason, value FROM ({METER_VALIDATED_SQL}) x
WHERE reason IS NOT NULL
"""

METER_DELIVERY_AUDIT_SQL = f"""
WITH o AS (SELECT kafka_partition, kafka_offset, count(*) AS n, min(kafka_ts) AS lo, max(kafka_ts) AS hi
           FROM meter_feed GROUP BY 1, 2),
r AS (SELECT o.*, x.reason, o.kafka_offset - row_number() OVER (PARTITION BY o.kafka_partition ORDER BY o.kafka_offset) AS run
      FROM o JOIN ({METER_VALIDATED_SQL}) x ON x.kafka_partition = o.kafka_partition AND x.kafka_offset = o.kafka_offset),
g AS (SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
             count(*) - count(reason) AS accepted, count(reason) AS rejected, CAST(sum(n - 1) AS BIGINT) AS copies,
             min(lo) AS first_ts, max(hi) AS last_ts
      FROM r GROUP BY kafka_partition, run)
SELECT kafka_partition, first_offset, last_offset,
       first_offset - lag(last_offset) OVER (PARTITION BY kafka_partition ORDER BY first_offset) - 1 AS missing_before,
       accepted, rejected, copies, first_ts, last_ts
FROM g
"""

MISSING_READINGS_SQL = f"""
WITH flats AS (SELECT household_id, building_number, floor, unit FROM households LEFT JOIN buildings USING (building_id)),
period AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2019-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)),
r AS ({METER_READINGS_SQL}),
seen AS (SELECT f.household_id, r.usage_date AS m FROM r JOIN flats f ON f.household_id = r.household_id
         UNION SELECT f.household_id, r.usage_date FROM r JOIN flats f
           ON r.household_id IS NULL AND f.building_number = r.building_number AND f.floor = r.floor AND f.unit = r.unit),
began AS (SELECT household_id, min(m) AS m FROM seen GROUP BY 1),
gaps AS (SELECT f.household_id, p.m, date_diff('month', DATE '2019-01-01', p.m)
                - row_number() OVER (PARTITION BY f.household_id ORDER BY p.m) AS run
         FROM flats f CROSS JOIN period p LEFT JOIN began b ON b.household_id = f.household_id
         WHERE (b.m IS NULL OR p.m >= b.m) AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.household_id = f.household_id AND s.m = p.m)),
runs AS (SELECT household_id, min(m) AS first_month, max(m) AS last_month, CAST(count(*) AS INTEGER) AS missing_months
         FROM gaps GROUP BY household_id, run),
refused AS (SELECT CAST(j ->> '$.household_id' AS BIGINT) AS household_id,
                   CAST(j ->> '$.year' AS BIGINT) * 12 + CAST(j ->> '$.month' AS BIGINT) AS number
            FROM ({METER_VALIDATED_SQL}) x
            WHERE reason IS NOT NULL AND thh IN ('BIGINT', 'UBIGINT') AND ty IN ('BIGINT', 'UBIGINT') AND tm IN ('BIGINT', 'UBIGINT')
              AND CAST(j ->> '$.month' AS BIGINT) BETWEEN 1 AND 12)
SELECT r.household_id, f.building_number, f.floor, f.unit, r.first_month, r.last_month, r.missing_months,
       (SELECT count(*) FROM refused x WHERE x.household_id = r.household_id
          AND x.number BETWEEN year(r.first_month) * 12 + month(r.first_month) AND year(r.last_month) * 12 + month(r.last_month))
         AS rejected_readings
FROM runs r JOIN flats f USING (household_id)
"""

USAGE_ALERT_FLAGS_SQL = f"""
SELECT kafka_partition, kafka_offset, household_id, usage_date, power, water, heating,
       heating >= 1200 OR power >= 500 AS energy_alert
FROM ({METER_READINGS_SQL}) r
"""

MONTHLY_CARBON_SQL = f"""
SELECT usage_date, energy_type, count(*) AS ledger_rows, count(DISTINCT household_id) AS households,
       sum(amount) AS total_amount, sum(emission) AS total_emission
FROM ({METER_LEDGER_SQL}) l GROUP BY 1, 2
"""

LEDGER_BY_HOME_SQL = f"""
SELECT l.kafka_partition, l.kafka_offset, l.household_id, b.building_number, h.floor, h.unit,
       l.energy_type, l.usage_date, l.amount, l.emission
FROM ({METER_LEDGER_SQL}) l
JOIN households h ON l.household_id = h.household_id
JOIN buildings b ON h.building_id = b.building_id
"""

BUILDING_CARBON_MONTHLY_SQL = f"""
SELECT building_number, usage_date, energy_type, count(DISTINCT household_id) AS households,
       count(*) AS ledger_rows, sum(amount) AS total_amount, sum(emission) AS total_emission
FROM ({LEDGER_BY_HOME_SQL}) x GROUP BY 1, 2, 3
"""

HOUSEHOLD_YEARLY_USAGE_SQL = f"""
SELECT household_id, year, count(*) AS readings, CAST(count(DISTINCT month) AS INTEGER) AS months,
       sum(power) AS power, sum(water) AS water, sum(heating) AS heating,
       sum(power * 0.4747 + water * 0.449 + heating * 0.202) AS emission,
       count(*) FILTER (WHERE heating >= 1200 OR power >= 500) AS alert_readings
FROM ({METER_READINGS_SQL}) r WHERE household_id IS NOT NULL GROUP BY 1, 2
"""

HOUSEHOLD_IDS_SQL = f"""
WITH b AS (SELECT building_number, floors, units_per_floor,
                  coalesce(sum(floors * units_per_floor) OVER (ORDER BY building_number
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
           FROM buildings),
t AS (SELECT building_number, floor, unit, count(*) AS readings FROM ({METER_READINGS_SQL}) r
      WHERE building_number IS NOT NULL AND floor IS NOT NULL AND unit IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(t.building_number AS INTEGER) AS building_number, CAST(t.floor AS INTEGER) AS floor,
       CAST(t.unit AS INTEGER) AS unit,
       CAST(CASE WHEN b.building_number IS NOT NULL AND t.floor BETWEEN 1 AND b.floors
                  AND t.unit BETWEEN 1 AND b.units_per_floor
             THEN b.off + (t.floor - 1) * b.units_per_floor + t.unit END AS BIGINT) AS derived_id,
       t.readings
FROM t LEFT JOIN b ON t.building_number = b.building_number
"""

APPROX_MONTHLY_HOUSEHOLDS_EXACT_SQL = f"""
SELECT usage_date, count(DISTINCT household_id) AS households, count(*) AS readings
FROM ({METER_READINGS_SQL}) r GROUP BY 1
"""

METER_ALERTS_SQL = f"""
SELECT kafka_partition, kafka_offset, household_id, usage_date, power, heating,
       '주의! ' || coalesce(CAST(household_id AS VARCHAR), 'None') || '번 가구에서 전력 사용량('
       || CAST(power AS VARCHAR) || ') 또는 난방 사용량(' || CAST(heating AS VARCHAR)
       || ')이 기준치를 초과했습니다.' AS message
FROM ({METER_READINGS_SQL}) r WHERE heating >= 1200 OR power >= 500
"""

METER_SPIKE_READINGS_SQL = f"""
WITH r AS ({METER_READINGS_SQL}),
m AS (SELECT household_id, quantile_disc(power, 0.5) AS median_power,
             quantile_disc(water, 0.5) AS median_water, quantile_disc(heating, 0.5) AS median_heating
      FROM r WHERE household_id IS NOT NULL GROUP BY 1)
SELECT r.kafka_partition, r.kafka_offset, r.household_id, r.usage_date, r.power, r.water, r.heating,
       m.median_power, m.median_water, m.median_heating,
       list_filter([CASE WHEN r.power > 3 * m.median_power THEN 'power' END,
                    CASE WHEN r.water > 3 * m.median_water THEN 'water' END,
                    CASE WHEN r.heating > 3 * m.median_heating THEN 'heating' END], lambda x: x IS NOT NULL) AS spiking
FROM r JOIN m USING (household_id)
WHERE r.power > 3 * m.median_power OR r.water > 3 * m.median_water OR r.heating > 3 * m.median_heating
"""

LATE_READING_LAG_SQL = f"""
WITH r AS (SELECT usage_date,
                  CAST(datediff('month', usage_date + INTERVAL 1 MONTH,
                                date_trunc('month', CAST(timezone('UTC', kafka_ts) AS DATE))) AS INTEGER) AS lag_months
           FROM ({METER_READINGS_SQL}) x WHERE usage_date IS NOT NULL)
SELECT usage_date, count(*) AS readings, count(*) FILTER (WHERE lag_months >= 1) AS late_readings,
       max(lag_months) AS max_lag_months
FROM r GROUP BY 1
"""

HOUSEHOLD_BUILDING_BENCHMARK_SQL = f"""
WITH h AS ({LEDGER_BY_HOME_SQL}),
m AS (SELECT building_number, usage_date, energy_type, quantile_disc(amount, 0.5) AS building_median
      FROM h GROUP BY 1, 2, 3)
SELECT h.kafka_partition, h.kafka_offset, h.household_id, h.building_number, h.usage_date,
       h.energy_type, h.amount, m.building_median,
       CASE WHEN m.building_median <> 0 THEN h.amount / m.building_median END AS ratio
FROM h JOIN m USING (building_number, usage_date, energy_type)
"""

ANNUAL_CARBON_STATEMENT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY household_id, year, month) AS copies
           FROM ({METER_READINGS_SQL}) x WHERE household_id IS NOT NULL
           WINDOW w AS (PARTITION BY household_id, year, month
                        ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC)),
flats AS (SELECT building_id, count(*) AS households FROM households GROUP BY 1),
y AS (SELECT b.building_id, b.building_number, r.year, any_value(f.households) AS households,
             count(*) AS reported_months, CAST(sum(copies - 1) AS BIGINT) AS repeated_readings,
             sum(power * 0.4747 + water * 0.449 + heating * 0.202) AS total_emission
      FROM r JOIN households h USING (household_id) JOIN buildings b ON h.building_id = b.building_id
      JOIN flats f ON f.building_id = b.building_id WHERE place = 1 GROUP BY 1, 2, 3)
SELECT y.building_id, y.building_number, y.year, y.households, y.reported_months, y.repeated_readings,
       y.reported_months / (12 * y.households) AS coverage, y.total_emission, p.total_emission AS previous_emission
FROM y LEFT JOIN y p ON p.building_id = y.building_id AND p.year = y.year - 1
"""
