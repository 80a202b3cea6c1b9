"""Penalties of the fare model chosen by cross-validation, from one reading of the sample.

An elastic net needs no trips, only the sums of products of its inputs. They are summed once per
fold. The sums of all other folds then give a fold's model for any penalty, and the fold's own
sums give that model's error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.fares import CATEGORICAL, LABEL, NUMERIC, add_folds
from civicflow.session import ship_package

#: Grid searched by default: L1 shares and penalty strengths.
DEFAULT_ALPHAS = [0.1, 0.2]
DEFAULT_REG_PARAMS = [0.01, 0.02]
ONE = "one"
#: Sweeps of coordinate descent for each step of all coefficients together.
TOGETHER = 10


def fold_products(sample: DataFrame, folds: int) -> DataFrame:
    """(fold, a, b, total): the sum of ``a * b`` over a fold's trips, for each pair of inputs.

    Inputs are the numbers, the fare, the constant ``one``, and a 0/1 input ``column=value`` for
    each categorical value; pairs that never meet have no row. The table has at most one row per
    fold and pair of inputs, however many trips there are. Trips without one of the numbers are
    left out; a missing categorical value sets no input.
    """
    numbers = [ONE, *NUMERIC, LABEL]
    values = {ONE: F.lit(1.0), **{c: F.col(c).cast("double") for c in numbers[1:]}}
    pairs = list(combinations_with_replacement(numbers, 2))
    cells = (add_folds(sample, folds).dropna(subset=[*NUMERIC, LABEL]).groupBy("fold", *CATEGORICAL)
             .agg(*[F.sum(values[a] * values[b]).alias(f"{a}*{b}") for a, b in pairs]))

    def product(a, b, total) -> F.Column:
        return F.struct(a.alias("a"), b.alias("b"), total.alias("total"))

    own = {c: F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in CATEGORICAL}
    products = [product(F.lit(a), F.lit(b), F.col(f"`{a}*{b}`")) for a, b in pairs]
    products += [product(own[c], F.lit(x), F.col(f"`{ONE}*{x}`")) for c in CATEGORICAL for x in numbers]
    products += [product(own[c], own[d], F.col(f"`{ONE}*{ONE}`")) for c, d in combinations_with_replacement(CATEGORICAL, 2)]
    return (cells.select("fold", F.inline(F.array(*products))).where("a is not null and b is not null")
            .groupBy("fold", "a", "b").agg(F.sum("total").alias("total")))


def elastic_net(related: np.ndarray, target: np.ndarray, l1: float, l2: float, start: np.ndarray,
                tolerance: float = 1e-7, sweeps: int = 1000) -> np.ndarray:
    """Coefficients by coordinate descent, for inputs and label of mean 0 and deviation 1.

    ``related`` holds the correlations of the inputs with each other, ``target`` those with the
    label. Descent alone is slow where inputs say nearly the same, as zones of few trips do. So
    after every few sweeps the coefficients that are not 0 move together to their common optimum; they
    stop where the first one reaches 0.
    """
    weights = start.copy()
    for sweep in range(sweeps):
        before, said = weights.copy(), related @ weights
        for j in range(len(weights)):
            rest = target[j] - said[j] + weights[j]
            new = np.sign(rest) * max(abs(rest) - l1, 0.0) / (1.0 + l2)
            if new != weights[j]:
                said += related[j] * (new - weights[j])
                weights[j] = new
        if np.abs(weights - before).max(initial=0.0) < tolerance:
            break
        free = np.flatnonzero(weights)
        if sweep % TOGETHER or not len(free):
            continue
        now = weights[free]
        square = related[np.ix_(free, free)] + (l2 + 1e-9) * np.eye(len(free))
        best = np.linalg.solve(square, target[free] - l1 * np.sign(now))
        turned = best * now <= 0
        way = np.where(turned, now / np.where(turned, now - best, 1.0), 1.0)
        weights[free] = np.where(turned & (way == way.min()), 0.0, now + way.min() * (best - now))
    return weights


def _matrix(products: pd.DataFrame, column: str, names: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(names), len(names)))
    a, b = products["a"].map(names), products["b"].map(names)
    out[a, b] = out[b, a] = products[column]
    return out


def _errors(products: pd.DataFrame, grid: list[tuple[float, float]]) -> Iterator[tuple[float, float, float]]:
    """(alpha, reg_param, rmse) of one fold, whose products with the other folds' are given."""
    inputs = [ONE, *sorted({*products["a"], *products["b"]} - {ONE, LABEL}), LABEL]
    names = {x: i for i, x in enumerate(inputs)}
    train, held_out = (_matrix(products, c, names) for c in ("others", "own"))
    if not train[0, 0] or not held_out[0, 0]:
        return
    mean = train[0] / train[0, 0]
    spread = train / train[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    used = np.flatnonzero(scale[:-1] > 1e-9 * np.maximum(1, np.abs(mean[:-1])))
    of_label = scale[-1] or 1.0
    related = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
    target = spread[used, -1] / scale[used] / of_label
    weights = np.zeros(len(used))
    for alpha, strength in sorted(grid, key=lambda pair: -pair[0] * pair[1]):
        penalty = strength / of_label
        weights = elastic_net(related, target, alpha * penalty, (1 - alpha) * penalty, weights)
        # The error of a trip is the sum of its inputs times these.
        by = np.zeros(len(names))
        by[used], by[-1] = -weights * of_label / scale[used], 1.0
        by[0] = -by @ mean
        yield alpha, strength, float(np.sqrt(max(by @ held_out @ by, 0) / held_out[0, 0]))


def tune(sample: DataFrame, alphas=DEFAULT_ALPHAS, reg_params=DEFAULT_REG_PARAMS, folds: int = 3) -> DataFrame:
    """Mean error of the elastic net over ``folds`` for each pair of L1 share and strength.

    Returns alpha, reg_param, rmse and ``best``, which marks the lowest error. Penalties act on
    inputs of deviation 1, as in ``fares.fit_fare_model``. Folds follow from the rows' content.
    The sample is read once; each fold's models are fitted in a task of their own, whose memory
    depends on the number of inputs alone (zones and weekdays: some hundreds).
    """
    ship_package(sample.sparkSession)
    grid = [(float(a), float(r)) for a in alphas for r in reg_params]

    def fitted(products: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(_errors(products, grid)), columns=["alpha", "reg_param", "rmse"])

    own = F.col("fold") == F.col("held_out")
    by_model = (fold_products(sample, folds).withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
                .groupBy("held_out", "a", "b")
                .agg(F.sum(F.when(own, F.col("total")).otherwise(0.0)).alias("own"),
                     F.sum(F.when(own, 0.0).otherwise(F.col("total"))).alias("others")))
    errors = by_model.groupBy("held_out").applyInPandas(fitted, "alpha double, reg_param double, rmse double")
    scores = errors.groupBy("alpha", "reg_param").agg(F.avg("rmse").alias("rmse"))
    return scores.withColumn("best", F.row_number().over(Window.orderBy("rmse", "alpha", "reg_param")) == 1)
