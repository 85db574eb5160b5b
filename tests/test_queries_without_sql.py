"""Queries whose result has no single exact SQL form, checked by other means.

* book_term_matrix: converting the maps back to rows gives the exact counts.
* approx_vocabulary_size, approx_top_words: within their stated error bounds
  of exact counts computed by DuckDB.
* smooth_term_trend, trend_confidence_band: against a direct NumPy fit.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_views
from wordloom.plans import frequency, matrix
from wordloom.plans.reference_sql import COUNTS_CTE, LINES_CTE, WORDS_CTE, with_ctes

WORD_COUNTS_SQL = with_ctes(LINES_CTE, WORDS_CTE, COUNTS_CTE)

TERMS = ("the", "of", "liberty", "and")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


def test_book_term_matrix_round_trip(spark, scale):
    root = data_dir(scale)
    maps = frequency.book_term_matrix(spark, root)
    back = maps.select("work_id", F.explode("terms").alias("word", "n"))
    got = sorted(tuple(r) for r in back.collect())
    con = duck_views(root)
    want = sorted(con.execute(WORD_COUNTS_SQL + "SELECT work_id, word, n FROM counts").fetchall())
    assert got == want


def test_approx_vocabulary_size_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {r.work_id: (r.words, r.vocabulary) for r in frequency.approx_vocabulary_size(spark, root).collect()}
    con = duck_views(root)
    exact = con.execute(
        WORD_COUNTS_SQL + "SELECT work_id, sum(n), count(*) FROM counts GROUP BY work_id"
    ).fetchall()
    assert len(got) == len(exact)
    close = 0
    for work_id, words, distinct in exact:
        g_words, vocab = got[work_id]
        assert g_words == words
        err = abs(vocab - distinct) / distinct
        assert err <= 0.10
        close += err <= 0.05
        if distinct <= 1000:
            assert vocab == distinct
    assert close >= 0.95 * len(exact)


def test_approx_top_words_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {r.word: r.n for r in frequency.approx_top_words(spark, root).collect()}
    con = duck_views(root)
    exact = dict(
        con.execute(WORD_COUNTS_SQL + "SELECT word, sum(n) FROM counts GROUP BY word").fetchall()
    )
    total = sum(exact.values())
    eps = 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(100, len(ranked)) - 1]
    assert len(got) == min(100, len(exact))
    for w, n in got.items():
        assert exact[w] <= n <= exact[w] + eps
        assert exact[w] >= kth - eps
    for w, f in exact.items():
        if f > kth + eps:
            assert w in got


def _numpy_loess(points, span=0.75):
    """(year -> (fitted, se)) for one term's (year, share) points."""
    xs = np.array([p[0] for p in points], dtype=float)
    ys = np.array([p[1] for p in points], dtype=float)
    m = len(xs)
    q = math.floor(span * m)
    years = sorted(set(xs))

    def weights(x0):
        if q < 1:
            return None
        d = np.abs(xs - x0)
        h = np.sort(d)[q - 1]
        if h == 0:
            return None
        return np.clip(1 - (d / h) ** 3, 0, None) ** 3

    def smoother_row(x0):
        w = weights(x0)
        if w is None:
            return None
        X = np.stack([np.ones(m), xs - x0, (xs - x0) ** 2], axis=1)
        A = X.T @ (w[:, None] * X)
        if len({x for x, wi in zip(xs, w) if wi > 0}) < 3:
            return None
        return (np.linalg.inv(A) @ (X.T * w))[0]

    rows = {x0: smoother_row(x0) for x0 in years}
    fitted = {x0: (None if r is None else float(r @ ys)) for x0, r in rows.items()}
    if any(r is None for r in rows.values()):
        return {x0: (fitted[x0], None) for x0 in years}
    own = np.array([rows[x][i] for i, x in enumerate(xs)])
    resid = ys - np.array([fitted[x] for x in xs])
    nu = own.sum()
    sigma = math.sqrt((resid @ resid) / (m - nu)) if m > nu else None
    return {
        x0: (fitted[x0], None if sigma is None else sigma * float(np.sqrt(rows[x0] @ rows[x0])))
        for x0 in years
    }


def _shares(spark, root):
    trend = matrix.term_trend_by_year(spark, root, terms=TERMS).collect()
    by_term = {}
    for r in trend:
        by_term.setdefault(r.term, []).append((r.year, r.share))
    return by_term


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_smooth_term_trend_matches_numpy(spark):
    root = data_dir("sf0.01")
    by_term = _shares(spark, root)
    assert by_term
    got = {(r.term, r.year): r.fitted for r in matrix.smooth_term_trend(spark, root, terms=TERMS).collect()}
    n = 0
    for term, pts in by_term.items():
        for year, (fit, _se) in _numpy_loess(pts).items():
            assert _close(got[(term, int(year))], fit), (term, year)
            n += 1
    assert len(got) == n


def test_trend_confidence_band_matches_numpy(spark):
    root = data_dir("sf0.01")
    by_term = _shares(spark, root)
    band = matrix.trend_confidence_band(spark, root, terms=TERMS).collect()
    got = {(r.term, r.year): r for r in band}
    for term, pts in by_term.items():
        for year, (fit, se) in _numpy_loess(pts).items():
            r = got[(term, int(year))]
            assert _close(r.fitted, fit)
            if se is not None and r.se is not None:
                assert _close(r.se, se, 1e-5)
                assert r.lower <= r.fitted <= r.upper
