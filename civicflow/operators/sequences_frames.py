"""Ordered per-series frames computed in calendar chunks.

Row offsets within a series (the previous row, the ``size`` previous rows,
the row's position) are ordinary window functions, but a window partitioned
by series alone puts a whole series into one task. Here each series is cut
into chunks (calendar months by default): the windows run per (series,
chunk), and each chunk receives what it needs from earlier chunks - their
row counts and their last ``size`` rows - through a small per-chunk table.
No task holds more than one chunk of one series. The per-chunk table is
joined back without a broadcast hint: adaptive execution broadcasts it when
its measured size is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def ordered_frames(df: DataFrame, series: str, order: list[Column], date_col: str,
                   values: list[str], size: int, unit: str = "month") -> DataFrame:
    """``df`` plus ``_pos`` and ``_prev``.

    ``_pos`` is the row's 0-based position in its series under ``order``
    (which must start with ``date_col``); ``_prev`` holds the previous
    ``size`` rows, oldest first, each a struct of ``values`` (fewer at the
    start of a series).
    """
    chunked = df.withColumn("_chunk", F.date_trunc(unit, F.col(date_col)).cast("date"))
    row = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(series, "_chunk").orderBy(*order)
    local = (chunked.withColumn("_k", F.row_number().over(w) - 1)
             .withColumn("_inside", F.collect_list(row).over(w.rowsBetween(-size, -1)))
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(series, "_chunk"))))

    tails = (local.where(F.col("_k") >= F.col("_n") - size)
             .groupBy(series, "_chunk")
             .agg(F.first("_n").alias("_n"),
                  F.sort_array(F.collect_list(F.struct(F.col("_k"), row.alias("r")))).alias("_tail")))
    cw = Window.partitionBy(series).orderBy("_chunk")
    carried = tails.select(
        series, "_chunk",
        F.coalesce(F.sum("_n").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"),
        F.transform(F.flatten(F.collect_list("_tail").over(cw.rowsBetween(-size, -1))),
                    lambda e: e["r"]).alias("_carry"))

    j = local.join(carried, [series, "_chunk"], "left")
    carry_len = F.size("_carry")
    take = F.least(F.greatest(F.lit(size) - F.col("_k"), F.lit(0)), carry_len)
    from_carry = F.slice("_carry", carry_len - take + 1, take)
    return (j.withColumn("_pos", (F.col("_before") + F.col("_k")).cast("int"))
            .withColumn("_prev", F.concat(from_carry, F.col("_inside")))
            .drop("_chunk", "_k", "_inside", "_n", "_before", "_carry"))
