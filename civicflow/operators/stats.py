"""Column profiles and split sizes for any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)


def profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Non-null count, mean, sample deviation, min and max per column, in one scan.

    Numeric columns get all five statistics; text columns get their count
    and lexical min and max with NULL mean and deviation; dates, timestamps
    and nested columns are skipped. Min and max are rendered as text so that
    one table holds every column type.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in (cols or df.columns)
             if isinstance(fields[c], (NumericType, StringType, BooleanType))
             and not isinstance(fields[c], (DateType, TimestampType, TimestampNTZType))]
    aggs = []
    for i, c in enumerate(names):
        numeric = isinstance(fields[c], NumericType)
        x = F.col(c).cast("double") if numeric else F.col(c)
        aggs += [F.count(F.col(c)).alias(f"n{i}"),
                 (F.avg(x) if numeric else F.lit(None).cast("double")).alias(f"mean{i}"),
                 (F.stddev_samp(x) if numeric else F.lit(None).cast("double")).alias(f"sd{i}"),
                 F.min(x).cast("string").alias(f"min{i}"), F.max(x).cast("string").alias(f"max{i}")]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, non_null bigint, mean_value double, stddev_value double, "
                "min_value string, max_value string")
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                                 F.col(f"mean{i}").alias("mean_value"), F.col(f"sd{i}").alias("stddev_value"),
                                 F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value"))
                        for i, c in enumerate(names)])
    return wide.select(F.inline(entries))


def split_sizes(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows per split label."""
    return df.groupBy(split_col).agg(F.count(F.lit(1)).alias("rows"))
