"""Smoothed arcs against a direct fit with NumPy over all lines."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tests.conftest import data_dir, duck_views
from wordloom.operators.splines import PENALTIES, curvature
from wordloom.plans import sentiment
from wordloom.plans.reference_sql import LINES_CTE, WORDS_CTE, with_ctes

LINE_POLARITY_SQL = with_ctes(LINES_CTE, WORDS_CTE) + """
, polarity AS (SELECT DISTINCT word, sentiment FROM lexicon_words WHERE lexicon = 'polarity'),
hits AS (
  SELECT work_id, linenumber, sum(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS y
  FROM words JOIN polarity USING (word) GROUP BY work_id, linenumber
)
SELECT work_id, linenumber, coalesce(y, 0) AS y FROM lines LEFT JOIN hits USING (work_id, linenumber) ORDER BY ALL
"""


def natural_spline(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """The curves through 1 at one knot and 0 at the others, by interpolation piece by piece."""
    n, h = len(knots), knots[1] - knots[0]
    out = np.zeros((len(x), n))
    for k in range(n):
        values = np.eye(n)[k]
        system, right = np.eye(n), np.zeros(n)
        for i in range(1, n - 1):
            system[i, i - 1 : i + 2] = h / 6, 2 * h / 3, h / 6
            right[i] = (values[i + 1] - 2 * values[i] + values[i - 1]) / h
        bend = np.linalg.solve(system, right)
        i = np.clip(np.searchsorted(knots, x, side="right") - 1, 0, n - 2)
        a, b = knots[i + 1] - x, x - knots[i]
        out[:, k] = (bend[i] * a**3 + bend[i + 1] * b**3) / (6 * h)
        out[:, k] += (values[i] / h - bend[i] * h / 6) * a + (values[i + 1] / h - bend[i + 1] * h / 6) * b
    return out


def test_roughness_is_the_integral_of_the_squared_bend():
    x = np.linspace(0, 1, 90_001)
    bends = np.diff(natural_spline(x, np.linspace(0, 1, 10)), 2, axis=0) / (x[1] - x[0]) ** 2
    assert np.allclose(bends.T @ bends * (x[1] - x[0]), curvature(10)[1], rtol=2e-3, atol=5)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_arcs_equal_a_direct_fit(spark, scale):
    views: duckdb.DuckDBPyConnection = duck_views(data_dir(scale))
    works: dict[int, list[float]] = {}
    for work, _, y in views.execute(LINE_POLARITY_SQL).fetchall():
        works.setdefault(work, []).append(float(y))
    knots, rough, want = np.linspace(0, 1, 10), curvature(10)[1], {}
    for work, y in works.items():
        m = len(y)
        if m < 20:
            continue
        basis = natural_spline(np.arange(m) / (m - 1), knots)
        fits = []
        for penalty in PENALTIES:
            hat = np.linalg.solve(basis.T @ basis / m + penalty * rough, basis.T / m)
            error = np.mean((y - basis @ hat @ y) ** 2)
            fits.append((error / (1 - np.trace(hat @ basis) / m) ** 2, penalty, hat @ y))
        best = min(fits, key=lambda f: f[:2])[2]
        want |= {(work, i): v for i, v in enumerate(natural_spline(np.arange(101) / 100, knots) @ best)}
    got = {(r.work_id, r.percent): r.fitted for r in sentiment.smooth_sentiment_arcs(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and max(abs(got[k] - want[k]) for k in want) < 1e-8
