"""Smooth curves through series of any length, as penalised cubic splines.

A curve has few knots, so all that its fit needs of the points are some sums between each two
knots. Spark adds these up; what is solved per series afterwards is a system as large as the
number of knots, however many points there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOTS = 10
# Weights of the roughness among which the best is chosen.
PENALTIES = tuple(10.0**e for e in range(-9, 2))


def curvature(knots: int) -> tuple[np.ndarray, np.ndarray]:
    """For a natural spline with evenly spaced knots on 0 to 1 and the values g at them:

    the matrix that gives its second derivatives at the knots, and the one whose form in g
    is the integral of the squared second derivative.
    """
    h = 1 / (knots - 1)
    inner = np.arange(knots - 2)
    change = np.zeros((knots, knots - 2))
    change[inner, inner] = change[inner + 2, inner] = 1 / h
    change[inner + 1, inner] = -2 / h
    share = np.diag(np.full(knots - 2, 2 * h / 3)) + (np.eye(knots - 2, k=1) + np.eye(knots - 2, k=-1)) * h / 6
    second = np.zeros((knots, knots))
    second[1:-1] = np.linalg.solve(share, change.T)
    return second, change @ np.linalg.solve(share, change.T)


def _parts(x, h):
    """What a point between two knots takes of their values and of their second derivatives."""
    up = 1 - x
    return [up, x, (up * up * up - up) * (h * h / 6), (x * x * x - x) * (h * h / 6)]


def _basis(between: np.ndarray, second: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Rows that turn values at the knots into the curve's values at the given places."""
    values = np.eye(len(second))
    a, b, c, d = parts[:, :, None]
    return a * values[between] + b * values[between + 1] + c * second[between] + d * second[between + 1]


def best_curve(count: float, squares: float, gram: np.ndarray, moments: np.ndarray, rough: np.ndarray) -> np.ndarray:
    """Values at the knots, with the penalty of smallest generalised cross-validation error."""
    best, least = moments * 0, np.inf
    for penalty in PENALTIES:
        inverse = np.linalg.inv(gram / count + penalty * rough)
        g = inverse @ (moments / count)
        error = max(0.0, (squares - 2 * g @ moments + g @ gram @ g) / count)
        freedom = np.trace(inverse @ gram) / count
        score = error / (1 - freedom / count) ** 2
        if score < least:
            best, least = g, score
    return best


def smooth_curves(points: DataFrame, key: str, steps: int = 100, knots: int = KNOTS) -> DataFrame:
    """``(key, step, fitted)``: each series' smooth at ``step / steps``, for every step from 0 on.

    ``points`` holds ``key``, ``x`` from 0 to 1 and ``y``. The curve is the natural cubic spline with
    ``knots`` even knots that minimises the mean squared error plus the penalised roughness. A series
    needs points in more places than the curve has knots.
    """
    h = 1 / (knots - 1)
    place = F.least(F.floor(F.col("x") * (knots - 1)), F.lit(knots - 2)).cast("int")
    inside = F.col("x") * (knots - 1) - F.col("between")
    split = points.withColumn("between", place).withColumn("inside", inside)
    terms = _parts(F.col("inside"), h)
    named = split.select(key, "between", "y", *[t.alias(f"p{i}") for i, t in enumerate(terms)])
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    sums = named.groupBy(key, "between").agg(
        F.array(
            F.count("y").cast("double"),
            F.sum(F.col("y") * F.col("y")).cast("double"),
            *[F.sum(F.col(f"p{i}") * F.col("y")) for i in range(4)],
            *[F.sum(F.col(f"p{i}") * F.col(f"p{j}")) for i, j in pairs],
        ).alias("sums")
    )
    series = sums.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("between", "sums"))).alias("parts"))
    second, rough = curvature(knots)
    at = np.arange(steps + 1) / steps
    left = np.minimum((at * (knots - 1)).astype(int), knots - 2)
    curve = _basis(left, second, np.array(_parts(at * (knots - 1) - left, h)))

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corner = np.eye(4)
        for frame in frames:
            fitted = []
            for parts in frame["parts"]:
                gram, moments, totals = np.zeros((knots, knots)), np.zeros(knots), np.zeros(2)
                for part in parts:
                    values = np.asarray(part["sums"])
                    own = _basis(np.full(4, part["between"]), second, corner)
                    square = np.zeros((4, 4))
                    for (i, j), value in zip(pairs, values[6:]):
                        square[i, j] = square[j, i] = value
                    gram += own.T @ square @ own
                    moments += own.T @ values[2:6]
                    totals += values[:2]
                fitted.append(curve @ best_curve(*totals, gram, moments, rough))
            yield pd.DataFrame({"key": frame[key], "curve": fitted})

    kind = points.schema[key].dataType.simpleString()
    curves = series.mapInPandas(fit, f"key {kind}, curve array<double>")
    return curves.select(F.col("key").alias(key), F.posexplode("curve").alias("step", "fitted"))
