"""Months for which a registered flat has no usable meter reading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import json_fields as J
from civicflow.operators.metering import KEY, validate_readings
from civicflow.session import checkpointed
from civicflow.sources.dimensions import broadcast_if_small

HOME = ["building_number", "floor", "unit"]


def _number(year: Column, month: Column) -> Column:
    """Months since year 0. Years far outside the calendar count as its ends."""
    return F.greatest(F.lit(0), F.least(F.lit(99_999), year)) * 12 + month - 1


def _first_day(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def reported_months(feed: DataFrame) -> DataFrame:
    """What each distinct message of the feed says about its household and month, and whether it
    was ``accepted``. Fields that are no JSON integers are NULL."""
    rows = validate_readings(feed)
    field = {c: J.integer_or_null(F.col("_v"), c) for c in ("household_id", *HOME, "year", "month")}
    return (rows.select(*KEY, F.col("reason").isNull().alias("accepted"), *[field[c].alias(c) for c in ("household_id", *HOME)],
                        F.when(field["month"].between(1, 12), _number(field["year"], field["month"])).alias("number"))
            .dropDuplicates(KEY))


def missing_months(messages: DataFrame, households: DataFrame, buildings: DataFrame,
                   first: dt.date = dt.date(2019, 1, 1), last: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Unbroken runs of months without a reading, per household.

    A household is expected to report from its first reading on, or from ``first`` if it never
    did, until ``last``. Readings without a household_id count for the flat that they name.
    ``messages`` come from ``reported_months`` and are read several times.
    """
    start, end = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    numbers = buildings.select("building_id", "building_number")
    flats = checkpointed(households.join(broadcast_if_small(numbers), "building_id", "left")
                         .select("household_id", *[F.col(c).cast("int").alias(c) for c in HOME]))
    # One row per household or flat and month, however often it was sent.
    said = messages.where("accepted and number is not null").select(
        "household_id", *[F.when(F.col("household_id").isNull(), F.col(c)).alias(c) for c in HOME], "number").distinct()
    by_id = said.where("household_id is not null").join(flats.select("household_id"), "household_id").select("household_id", "number")
    by_home = said.where("household_id is null").drop("household_id").join(flats, HOME).select("household_id", "number")
    present = by_id.unionByName(by_home)
    # Before the period a reading only tells that the household reports; the months next to the
    # period stand for "reported before" and "the end".
    edges = flats.select("household_id").join(present.select("household_id").distinct(), "household_id", "left_anti").select(
        "household_id", F.lit(start - 1).alias("number"))
    marks = (present.select("household_id", F.greatest(F.lit(start - 1), F.least(F.lit(end + 1), "number")).alias("number"))
             .unionByName(edges).unionByName(flats.select("household_id", F.lit(end + 1).alias("number"))).distinct())
    following = F.lead("number").over(Window.partitionBy("household_id").orderBy("number"))
    runs = (marks.withColumn("_next", following).where(F.col("_next") > F.col("number") + 1)
            .select("household_id", (F.col("number") + 1).alias("_from"), (F.col("_next") - 1).alias("_to")))
    refused = messages.where("not accepted and household_id is not null and number is not null").groupBy(
        F.col("household_id").alias("_household"), "number").agg(F.count(F.lit(1)).alias("_refused"))
    within = (F.col("household_id") == F.col("_household")) & F.col("number").between(F.col("_from"), F.col("_to"))
    counted = runs.join(refused, within, "left").groupBy("household_id", "_from", "_to").agg(
        F.coalesce(F.sum("_refused"), F.lit(0)).alias("rejected_readings"))
    return counted.join(flats, "household_id").select(
        "household_id", *HOME, _first_day(F.col("_from")).alias("first_month"), _first_day(F.col("_to")).alias("last_month"),
        (F.col("_to") - F.col("_from") + 1).cast("int").alias("missing_months"), "rejected_readings")
