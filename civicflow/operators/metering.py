"""Household metering: reading validation, carbon ledger, alerts and rollups.

A reading is a JSON message of one household-month. Accepted readings become
three ledger rows (power, water, heating) with their carbon emission; rejected
rows carry one reason. Every operator here works on batch and streaming
DataFrames alike, except where a cross-row step (deduplication, distinct
counts) is noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import json_fields as J
from civicflow.functions.pinning import pinned
from civicflow.operators.running import running_total_before
from civicflow.sources.dimensions import broadcast_if_small

#: Ledger energy types (the labels stored in the ledger) and emission factors
#: in kg CO2 per unit: power 0.4747, water 0.449, heating 0.202.
ENERGY_TYPES = [
    ("power", "전력", 0.4747),
    ("water", "수도", 0.449),
    ("heating", "난방", 0.202),
]

#: Alert limits: a reading alerts when heating or power reaches its limit.
HEATING_LIMIT = 1200.0
POWER_LIMIT = 500.0

#: Alert text template; fields are household id, power and heating.
ALERT_TEMPLATE = "주의! {h}번 가구에서 전력 사용량({p}) 또는 난방 사용량({t})이 기준치를 초과했습니다."

KEY = ["kafka_partition", "kafka_offset"]
REQUIRED = ["year", "month", "power", "water", "heating"]
MEASURES = ["power", "water", "heating"]


def reject_reason(value: Column, parsed: Column) -> Column:
    """First applicable reason a reading is refused, NULL when accepted.

    'malformed': not a JSON object; 'missing': a required field absent or
    null; 'bad_type': year / month not JSON integers, a measure not a JSON
    number, or a present household_id that is not an integer; 'bad_month':
    month outside 1-12.
    """
    kinds = {k: J.kind(parsed, k) for k in REQUIRED + ["household_id"]}
    missing = None
    for k in REQUIRED:
        cond = ~J.present(kinds[k])
        missing = cond if missing is None else (missing | cond)
    bad_type = (~J.is_integer(kinds["year"]) | ~J.is_integer(kinds["month"])
                | ~J.is_number(kinds["power"]) | ~J.is_number(kinds["water"])
                | ~J.is_number(kinds["heating"])
                | (J.present(kinds["household_id"]) & ~J.is_integer(kinds["household_id"])))
    month = J.get(parsed, "month", "bigint")
    return (F.when(~J.is_object(value, parsed), F.lit("malformed"))
            .when(missing, F.lit("missing"))
            .when(bad_type, F.lit("bad_type"))
            .when((month < 1) | (month > 12), F.lit("bad_month")))


def validate_readings(feed: DataFrame) -> DataFrame:
    """Feed rows with the parsed message ``_v`` and a ``reason`` (NULL = accepted).

    The message is parsed once and the reason computed once per row, even
    though later filters and projections refer to both many times.
    """
    parsed = pinned(feed, _v=J.parse(feed, F.col("value")))
    return pinned(parsed, reason=reject_reason(F.col("value"), F.col("_v")))


def usage_date(year: Column, month: Column) -> Column:
    """First day of year-month; NULL outside the calendar's range."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def calendar_year() -> Column:
    """The year of a reading as INT; messages may carry larger ones, which give NULL."""
    return F.col("year").try_cast("int").alias("year")


def readings_from(validated: DataFrame) -> DataFrame:
    """Typed accepted readings, one per input row (no deduplication)."""
    v = F.col("_v")
    year = J.get(v, "year", "bigint")
    month = J.get(v, "month", "bigint")
    return (validated.where(F.col("reason").isNull())
            .select(*KEY, "kafka_ts",
                    J.integer_or_null(v, "household_id").alias("household_id"),
                    J.integer_or_null(v, "building_number").alias("building_number"),
                    J.integer_or_null(v, "floor").alias("floor"),
                    J.integer_or_null(v, "unit").alias("unit"),
                    year.alias("year"), month.try_cast("int").alias("month"),
                    usage_date(year, month).alias("usage_date"),
                    *[J.get(v, m, "double").alias(m) for m in MEASURES]))


def rejects_from(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*KEY, "reason", "value")


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per (partition, offset): replayed feed rows are identical copies."""
    return feed.dropDuplicates(KEY)


def accepted_readings(feed: DataFrame) -> DataFrame:
    """Distinct accepted readings of a batch feed.

    Copies of a feed key are identical rows, so they are parsed where they
    lie and deduplicated afterwards: the shuffle then carries compact typed
    readings (partially deduplicated in each task) instead of message text.
    """
    return readings_from(validate_readings(feed)).dropDuplicates(KEY)


def rejected_rows(feed: DataFrame) -> DataFrame:
    return rejects_from(validate_readings(feed)).dropDuplicates(KEY)


def carbon_ledger(readings: DataFrame) -> DataFrame:
    """Three ledger rows per reading with amount and emission (not rounded)."""
    entries = F.array(*[F.struct(F.lit(label).alias("energy_type"), F.col(m).alias("amount"),
                                 (F.col(m) * F.lit(factor)).alias("emission"))
                        for m, label, factor in ENERGY_TYPES])
    return readings.select(*KEY, "household_id", "usage_date", F.inline(entries)).select(
        *KEY, "household_id", "energy_type", "usage_date", "amount", "emission")


def alert_flag() -> Column:
    """Heating or power at or over its limit; water never alerts."""
    return (F.col("heating") >= HEATING_LIMIT) | (F.col("power") >= POWER_LIMIT)


def usage_flags(readings: DataFrame) -> DataFrame:
    return readings.select(*KEY, "household_id", "usage_date", *MEASURES,
                           alert_flag().alias("energy_alert"))


def alert_text(household_id: Column, power: Column, heating: Column) -> Column:
    h = F.coalesce(household_id.cast("string"), F.lit("None"))
    pre, rest = ALERT_TEMPLATE.split("{h}")
    mid1, rest = rest.split("{p}")
    mid2, post = rest.split("{t}")
    return F.concat(F.lit(pre), h, F.lit(mid1), J.float_text(power), F.lit(mid2),
                    J.float_text(heating), F.lit(post))


def usage_alerts(readings: DataFrame) -> DataFrame:
    """One alert per reading at or over a limit, with its warning text."""
    return (readings.where(alert_flag())
            .select(*KEY, "household_id", "usage_date", "power", "heating",
                    alert_text(F.col("household_id"), F.col("power"), F.col("heating"))
                    .alias("message")))


def reading_messages(readings: DataFrame) -> DataFrame:
    """Each accepted reading re-encoded as a clean JSON message."""
    body = F.struct(*[F.col(c) for c in ["household_id", "building_number", "floor", "unit",
                                         "year", "month", "power", "water", "heating"]])
    return readings.select(*KEY, F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def monthly_carbon(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("usage_date", "energy_type")
            .agg(F.count(F.lit(1)).alias("ledger_rows"),
                 F.countDistinct("household_id").alias("households"),
                 F.sum("amount").alias("total_amount"),
                 F.sum("emission").alias("total_emission")))


def per_type_totals(grouped_keys: list[str], readings: DataFrame, extra_aggs: list) -> DataFrame:
    """Per-type totals from readings: one pass, then three rows per group.

    Every accepted reading yields exactly one ledger row of each type, so the
    per-type counts, distinct households and sums can be taken over readings
    directly; the aggregation reads a third of the ledger's rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), *extra_aggs,
            *[F.sum(m).alias(f"_a_{m}") for m in MEASURES],
            *[F.sum(F.col(m) * F.lit(f)).alias(f"_e_{m}") for m, _, f in ENERGY_TYPES]]
    wide = readings.groupBy(*grouped_keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(label).alias("energy_type"), F.col(f"_a_{m}").alias("total_amount"),
                                 F.col(f"_e_{m}").alias("total_emission"))
                        for m, label, _ in ENERGY_TYPES])
    return wide.select(*grouped_keys, F.col("_n").alias("ledger_rows"), "households", F.inline(entries))


def monthly_carbon_from_readings(readings: DataFrame) -> DataFrame:
    """The monthly carbon table computed from readings instead of ledger rows."""
    out = per_type_totals(["usage_date"], readings,
                    [F.countDistinct("household_id").alias("households")])
    return out.select("usage_date", "energy_type", "ledger_rows", "households", "total_amount",
                      "total_emission")


def home_directory(households: DataFrame, buildings: DataFrame) -> DataFrame:
    """household id -> building number, floor and unit (broadcast when small)."""
    homes = (households.select(F.col("household_id").alias("h_id"), "building_id", "floor", "unit")
             .join(broadcast_if_small(buildings.select("building_id", "building_number")),
                   "building_id", "inner"))
    return broadcast_if_small(homes)


def building_carbon_from_readings(readings: DataFrame, households: DataFrame,
                                  buildings: DataFrame) -> DataFrame:
    """Per building, month and type, from readings joined to their homes."""
    homes = home_directory(households, buildings).select("h_id", "building_number")
    own = readings.select("household_id", "usage_date", *MEASURES)
    located = own.join(homes, own["household_id"] == homes["h_id"], "inner")
    out = per_type_totals(["building_number", "usage_date"], located,
                    [F.countDistinct("household_id").alias("households")])
    return out.select("building_number", "usage_date", "energy_type", "households", "ledger_rows",
                      "total_amount", "total_emission")


def building_offsets(buildings: DataFrame) -> DataFrame:
    """Flats in all buildings with a smaller building number: the id offset.

    Computed as a running total cut into balanced ranges of building numbers,
    so no single task has to order the whole table.
    """
    size = F.col("floors").cast("bigint") * F.col("units_per_floor").cast("bigint")
    # flats per building number first, so equal numbers share one offset
    per_number = (buildings.groupBy("building_number").agg(F.sum(size).alias("flats")))
    offsets = (running_total_before(per_number, "building_number", F.col("flats"), "offset")
               .select("building_number", F.col("offset").cast("bigint").alias("offset")))
    return (buildings.select("building_id", "building_number", "floors", "units_per_floor")
            .join(offsets, "building_number", "left"))


def household_ids(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Dense household id per reported (building_number, floor, unit)."""
    triples = (readings.where(F.col("building_number").isNotNull() & F.col("floor").isNotNull()
                              & F.col("unit").isNotNull())
               .groupBy("building_number", "floor", "unit")
               .agg(F.count(F.lit(1)).alias("readings")))
    layout = (building_offsets(buildings)
              .select(F.col("building_number").cast("bigint").alias("b_number"),
                      "floors", "units_per_floor", "offset"))
    j = triples.join(layout, triples["building_number"] == layout["b_number"], "left")
    inside = (F.col("b_number").isNotNull() & F.col("floor").between(1, F.col("floors"))
              & F.col("unit").between(1, F.col("units_per_floor")))
    derived = F.when(inside, F.col("offset") + (F.col("floor") - 1) * F.col("units_per_floor")
                     + F.col("unit"))
    return j.select(F.col("building_number").try_cast("int").alias("building_number"),
                    F.col("floor").try_cast("int").alias("floor"), F.col("unit").try_cast("int").alias("unit"),
                    derived.cast("bigint").alias("derived_id"), "readings")


def ledger_by_home(ledger: DataFrame, households: DataFrame, buildings: DataFrame) -> DataFrame:
    """Ledger rows with the building number, floor and unit of their household."""
    homes = home_directory(households, buildings)
    return (ledger.join(homes, ledger["household_id"] == homes["h_id"], "inner")
            .select(*KEY, "household_id", "building_number", "floor", "unit", "energy_type",
                    "usage_date", "amount", "emission"))


def building_carbon_monthly(by_home: DataFrame) -> DataFrame:
    return (by_home.groupBy("building_number", "usage_date", "energy_type")
            .agg(F.countDistinct("household_id").alias("households"),
                 F.count(F.lit(1)).alias("ledger_rows"),
                 F.sum("amount").alias("total_amount"),
                 F.sum("emission").alias("total_emission")))


def household_yearly_usage(readings: DataFrame) -> DataFrame:
    emission = sum((F.col(m) * F.lit(f) for m, _, f in ENERGY_TYPES[1:]),
                   F.col("power") * F.lit(ENERGY_TYPES[0][2]))
    return (readings.where(F.col("household_id").isNotNull())
            .groupBy("household_id", calendar_year())
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("month").cast("int").alias("months"),
                 *[F.sum(m).alias(m) for m in MEASURES],
                 F.sum(emission).alias("emission"),
                 F.count_if(alert_flag()).alias("alert_readings")))


def latest_readings(readings: DataFrame) -> DataFrame:
    """The last received reading of each household, year and month.

    ``replaced`` counts the earlier ones it stands for. The choice is a maximum, so a household
    with very many readings is reduced inside each task before the shuffle.
    """
    last = F.max(F.struct("kafka_ts", *KEY, *MEASURES))
    return (readings.where(F.col("household_id").isNotNull())
            .groupBy("household_id", calendar_year(), "month")
            .agg(last.alias("last"), (F.count(F.lit(1)) - 1).alias("replaced"))
            .select("household_id", "year", "month", "replaced", *[f"last.{m}" for m in MEASURES]))


def annual_statement(readings: DataFrame, households: DataFrame, buildings: DataFrame) -> DataFrame:
    """Emission, reporting coverage and last year's emission per building and year.

    Every flat's month counts once, by its last received reading. Readings of unregistered
    households are left out.
    """
    homes = home_directory(households, buildings).select("h_id", "building_id", "building_number")
    flats = broadcast_if_small(households.groupBy("building_id").agg(F.count(F.lit(1)).alias("households")))
    own = latest_readings(readings)
    emission = sum((F.col(m) * F.lit(f) for m, _, f in ENERGY_TYPES[1:]),
                   F.col("power") * F.lit(ENERGY_TYPES[0][2]))
    yearly = (own.join(homes, own["household_id"] == homes["h_id"])
              .groupBy("building_id", "building_number", "year")
              .agg(F.count(F.lit(1)).alias("reported_months"),
                   F.sum("replaced").alias("repeated_readings"),
                   F.sum(emission).alias("total_emission")))
    year_before = Window.partitionBy("building_id").orderBy("year").rangeBetween(-1, -1)
    return yearly.join(flats, "building_id").select(
        "building_id", "building_number", "year", "households", "reported_months", "repeated_readings",
        (F.col("reported_months") / (12 * F.col("households"))).alias("coverage"), "total_emission",
        F.when(F.col("year").isNotNull(), F.first("total_emission").over(year_before))
        .alias("previous_emission"))


def approx_monthly_households(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct households per month, exact readings."""
    return (readings.groupBy("usage_date")
            .agg(F.approx_count_distinct("household_id", rsd).cast("bigint").alias("households_estimate"),
                 F.count(F.lit(1)).alias("readings")))


def spike_readings(readings: DataFrame, factor: float = 3.0) -> DataFrame:
    """Readings whose power, water or heating exceeds ``factor`` times the
    household's approximate median of that measure: a meter-fault screen.

    The median is an actual reading at most 0.01% of ranks off the lower
    median. It comes from a bounded quantile sketch, so even a household id
    shared by a huge number of readings aggregates in fixed memory.
    """
    own = readings.where(F.col("household_id").isNotNull())
    medians = own.groupBy("household_id").agg(
        *[F.percentile_approx(m, 0.5, 10000).alias(f"median_{m}") for m in MEASURES])
    j = own.join(medians, "household_id")
    over = [F.when(F.col(m) > F.lit(factor) * F.col(f"median_{m}"), F.lit(m)) for m in MEASURES]
    flagged = j.withColumn("spiking", F.array_compact(F.array(*over)))
    return (flagged.where(F.size("spiking") > 0)
            .select(*KEY, "household_id", "usage_date", *MEASURES,
                    *[f"median_{m}" for m in MEASURES], "spiking"))


def late_reading_lag(readings: DataFrame) -> DataFrame:
    """How late readings arrive, per usage month.

    A reading is normally sent early in the month after its usage month;
    ``lag_months`` counts the months between that expected month and the
    month of the broker time in UTC (0 = on time, negative = early). Per usage month:
    readings, readings at least one month late, and the largest lag.
    """
    arrival = F.trunc(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("kafka_ts"))), "month")
    lag = (F.months_between(arrival, F.add_months(F.col("usage_date"), 1))).cast("int")
    return (readings.where(F.col("usage_date").isNotNull())
            .select("usage_date", lag.alias("lag_months"))
            .groupBy("usage_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("lag_months") >= 1).alias("late_readings"),
                 F.max("lag_months").alias("max_lag_months")))


def building_benchmark(by_home: DataFrame) -> DataFrame:
    """Each ledger row against its building's approximate median for the month and type.

    The median is an actual amount at most 0.01% of ranks off the lower
    median, from a sketch of bounded size; ``ratio`` is amount over that
    median (NULL when the median is 0).
    """
    keys = ["building_number", "usage_date", "energy_type"]
    medians = by_home.groupBy(*keys).agg(
        F.percentile_approx("amount", 0.5, 10000).alias("building_median"))
    return (by_home.join(medians, keys, "inner")
            .select(*KEY, "household_id", *keys, "amount", "building_median",
                    F.when(F.col("building_median") != 0, F.col("amount") / F.col("building_median"))
                    .alias("ratio")))
