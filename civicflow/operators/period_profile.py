"""Profiles of the trip columns for any period, from one stored summary per day and column.

A summary holds counts, a sum and two sketches. Summaries of several days merge into one, so a
period costs as much as it has days, however many trips those had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import date_of
from civicflow.operators.trips import PROFILE_COLUMNS, profile_source

#: Size of the sketch of ranks: they are off by 0.07% of the values, in 99 of 100 cases.
RANK_SKETCH_SIZE = 4096
#: Size of the sketch of distinct values, as a power of two: off by 0.8% on average.
DISTINCT_SKETCH_BITS = 14


def daily_summaries(trips: DataFrame) -> DataFrame:
    """Per pickup_date and column_name: trips, non_null, nans, infinite, total, ranks and values
    (sketches).

    All columns are summed up in one scan. The sketch of ranks takes no NaN, so it gets an
    infinity in its place; the counts tell them apart.
    """
    aggs = []
    for name in PROFILE_COLUMNS:
        x = profile_source(name).cast("double") + F.lit(0.0)          # makes -0.0 and 0.0 one value
        aggs.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("trips"), F.count(x).alias("non_null"),
            F.count_if(F.isnan(x)).alias("nans"), F.count_if(x == float("inf")).alias("infinite"), F.sum(x).alias("total"),
            F.kll_sketch_agg_double(F.when(F.isnan(x), float("inf")).otherwise(x), RANK_SKETCH_SIZE).alias("ranks"),
            F.hll_sketch_agg(F.when(x.isNotNull(), F.xxhash64(x)), DISTINCT_SKETCH_BITS).alias("values")).alias(name))
    return (trips.groupBy(date_of(F.col("tpep_pickup_datetime")).alias("pickup_date")).agg(*aggs)
            .select("pickup_date", F.inline(F.array(*PROFILE_COLUMNS))))


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year with a trip, as period_start and period_end (excluded)."""
    day = F.col("pickup_date")
    month, year = F.trunc(day, "month"), F.trunc(day, "year")
    return (summaries.select("pickup_date").distinct()
            .select(F.inline(F.array(F.struct(month.alias("period_start"), F.add_months(month, 1).alias("period_end")),
                                     F.struct(year.alias("period_start"), F.add_months(year, 12).alias("period_end"))))).distinct())


def period_profile(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Count, mean, distinct values, median and 99th percentile of every column in each period.

    ``periods`` has a row per period (period_start, period_end) and may overlap. The two
    percentiles are values that occur; NaN counts as one value above all others.
    """
    within = (F.col("pickup_date") >= F.col("period_start")) & (F.col("pickup_date") < F.col("period_end"))
    merged = (summaries.join(F.broadcast(periods), within).groupBy("period_start", "period_end", "column_name")
              .agg(*[F.sum(c).alias(c) for c in ("trips", "non_null", "nans", "infinite", "total")],
                   F.kll_merge_agg_double("ranks", RANK_SKETCH_SIZE).alias("ranks"), F.hll_union_agg("values").alias("values")))
    def at(share: float) -> Column:
        value = F.kll_sketch_get_quantile_double("ranks", F.lit(share))
        nan = (F.ceil(F.lit(share) * F.col("non_null")) > F.col("non_null") - F.col("nans")) | ((value == float("inf")) & (F.col("infinite") == 0))
        return F.when(F.col("non_null") > 0, F.when(nan, float("nan")).otherwise(value))

    return merged.select("period_start", "period_end", "column_name", "trips", "non_null",
                         F.when(F.col("non_null") > 0, F.col("total") / F.col("non_null")).alias("mean_value"),
                         F.when(F.col("non_null") > 0, F.hll_sketch_estimate("values")).alias("distinct_values"),
                         at(0.5).alias("median_value"), at(0.99).alias("p99_value"))
