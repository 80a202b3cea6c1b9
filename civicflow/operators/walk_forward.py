"""Walk-forward test of a price estimate: refit every month on all earlier months.

One aggregation gives each market-month its row count, means and co-moments. Those of several
months add up, so a month's regression needs only the small monthly table and never the rows of
earlier months. A market has as many monthly rows as its history has months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import month_start
from civicflow.session import ship_package
from civicflow.sources.dimensions import broadcast_if_small

TARGET, INPUTS = "CER", ["natural_gas", "coal", "wti"]
SERIES = [TARGET, *INPUTS]
COEFFICIENTS = ["intercept", *[f"by_{s}" for s in INPUTS]]
FIT_SCHEMA = ("market_id bigint, month date, train_rows bigint, mean_target double, "
              + ", ".join(f"{c} double" for c in COEFFICIENTS))
#: Inputs count as dependent when a correlation matrix has an eigenvalue below this.
LEAST_EIGENVALUE = 1e-12


def complete_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with all four prices, with the first day of their month."""
    return panel.dropna(subset=SERIES).withColumn("month", month_start(F.col("date")))


def monthly_moments(rows: DataFrame) -> DataFrame:
    """Rows, means and sums of centred products of every pair of series, per market and month."""
    n = F.count(F.lit(1))
    return rows.groupBy("market_id", "month").agg(
        n.alias("rows"), *[F.avg(s).alias(f"mean_{s}") for s in SERIES],
        *[(F.covar_pop(a, b) * n).alias(f"{a}_{b}") for a in SERIES for b in SERIES])


def least_squares(products: np.ndarray) -> np.ndarray:
    """Slopes that fit the first series by the others; NaN when they are not unique."""
    scale = np.sqrt(np.diag(products)[1:])
    unknown = np.full(len(scale), np.nan)
    if not (np.isfinite(products).all() and (scale > 0).all()):
        return unknown
    correlation = products[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
        return unknown
    return np.linalg.solve(correlation, products[1:, 0] / scale) / scale


def fit_months(moments: DataFrame, least_rows: int = 30) -> DataFrame:
    """Coefficients per market and month, from the market's earlier months only.

    Months with fewer than ``least_rows`` earlier rows are left out; coefficients are NULL where
    the earlier prices do not determine them.
    """
    def fit(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        rows = months["rows"].to_numpy(float)
        means = months[[f"mean_{s}" for s in SERIES]].to_numpy(float)
        products = months[[f"{a}_{b}" for a in SERIES for b in SERIES]].to_numpy(float)
        origin = means[0]   # sums around a price of the market lose no digits
        away = means - origin
        total = np.cumsum(rows)
        sums = np.cumsum(rows[:, None] * away, axis=0)
        squares = np.cumsum(products.reshape(-1, len(SERIES), len(SERIES))
                            + rows[:, None, None] * away[:, :, None] * away[:, None, :], axis=0)
        out = []
        for i in range(1, len(months)):
            if total[i - 1] < least_rows:
                continue
            mean = sums[i - 1] / total[i - 1]
            slopes = least_squares(squares[i - 1] - total[i - 1] * np.outer(mean, mean))
            mean = mean + origin
            fitted = [mean[0] - slopes @ mean[1:], *slopes]
            out.append((months["market_id"].iloc[0], months["month"].iloc[i], int(total[i - 1]), mean[0],
                        *[None if np.isnan(v) else float(v) for v in fitted]))
        return pd.DataFrame(out, columns=["market_id", "month", "train_rows", "mean_target", *COEFFICIENTS])

    ship_package(moments.sparkSession)
    return moments.groupBy("market_id").applyInPandas(fit, FIT_SCHEMA)


def monthly_errors(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Root mean squared error per market and month of the fitted estimate and of the earlier mean."""
    estimate = sum((F.col(f"by_{s}") * F.col(s) for s in INPUTS), F.col("intercept"))

    def error(guess):
        return F.sqrt(F.avg((F.col(TARGET) - guess) * (F.col(TARGET) - guess)))

    return (rows.join(broadcast_if_small(fits), ["market_id", "month"])
            .groupBy("market_id", "month", "train_rows")
            .agg(F.count(F.lit(1)).alias("test_rows"), error(estimate).alias("rmse"),
                 error(F.col("mean_target")).alias("baseline_rmse")))
