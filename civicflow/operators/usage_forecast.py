"""Monthly usage forecasts: a seasonal profile times each household's own level.

The fitted model is two tables. ``profile`` holds the typical amount per energy type and
calendar month over all households. ``levels`` holds how far each household lies above or below
that profile, drawn towards 1 where it has reported few months. Both are medians, so a faulty
meter that reports many times its usage hardly moves them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.metering import ENERGY_TYPES
from civicflow.sources.dimensions import broadcast_if_small

#: Reported months at which a household's own level and the common one weigh the same.
EVEN_MONTHS = 12
#: Ranks of the approximate medians are at most 1 / ACCURACY off.
ACCURACY = 10000


def month_number(day: datetime.date) -> int:
    """Months since year 0."""
    return day.year * 12 + day.month - 1


def monthly_amounts(latest: DataFrame) -> DataFrame:
    """One row per household, month and energy type; ``number`` counts months since year 0."""
    amounts = F.array(*[F.struct(F.lit(label).alias("energy_type"), F.col(m).alias("amount"))
                        for m, label, _ in ENERGY_TYPES])
    return latest.select("household_id", (F.col("year").cast("bigint") * 12 + F.col("month") - 1).alias("number"),
                         F.inline(amounts))


def fit_profile(history: DataFrame) -> DataFrame:
    """Typical amount per energy type and calendar month (0 to 11)."""
    return (history.groupBy("energy_type", F.pmod("number", F.lit(12)).alias("calendar_month"))
            .agg(F.percentile_approx("amount", 0.5, ACCURACY).alias("typical")))


def fit_levels(history: DataFrame, profile: DataFrame) -> DataFrame:
    """Each household's usage relative to the profile, per energy type."""
    placed = history.withColumn("calendar_month", F.pmod("number", F.lit(12))).join(
        broadcast_if_small(profile), ["energy_type", "calendar_month"])
    ratio = F.when(F.col("typical") > 0, F.col("amount") / F.col("typical"))
    months = F.count(ratio)
    own = F.coalesce(F.percentile_approx(ratio, 0.5, ACCURACY), F.lit(1.0))
    return placed.groupBy("household_id", "energy_type").agg(
        ((own * months + EVEN_MONTHS) / (months + EVEN_MONTHS)).alias("level"))


def forecast(levels: DataFrame, profile: DataFrame, start: datetime.date) -> DataFrame:
    """Twelve months from ``start`` for every household and energy type of the model.

    A calendar month that no household ever reported takes the mean of the other months.
    """
    first = month_number(start)
    months = F.sequence(F.lit(first).cast("bigint"), F.lit(first + 11).cast("bigint"))
    grid = levels.select("*", F.explode(months).alias("number"))
    usual = profile.groupBy("energy_type").agg(F.avg("typical").alias("usual"))
    typical = broadcast_if_small(profile)
    return (grid.withColumn("calendar_month", F.pmod("number", F.lit(12)))
            .join(typical, ["energy_type", "calendar_month"], "left")
            .join(broadcast_if_small(usual), "energy_type")
            .select("household_id", "energy_type", "number",
                    F.greatest(F.lit(0.0), F.col("level") * F.coalesce("typical", "usual")).alias("forecast")))


def with_reported(forecasts: DataFrame, amounts: DataFrame, start: datetime.date) -> DataFrame:
    """Forecasts beside the amount reported for the month and that of twelve months earlier."""
    first = month_number(start)
    near = amounts.where(F.col("number").between(first - 12, first + 11))
    later = F.col("number") >= first
    reported = (near.groupBy("household_id", "energy_type",
                             F.when(later, F.col("number")).otherwise(F.col("number") + 12).alias("number"))
                .agg(F.max(F.when(later, F.col("amount"))).alias("actual"),
                     F.max(F.when(~later, F.col("amount"))).alias("last_year")))
    day = F.make_date(F.floor(F.col("number") / 12).cast("int"), (F.pmod("number", F.lit(12)) + 1).cast("int"), F.lit(1))
    return (forecasts.join(reported, ["household_id", "energy_type", "number"], "left")
            .select("household_id", "energy_type", day.alias("usage_date"), "actual", "last_year", "forecast"))
