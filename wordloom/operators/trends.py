"""Yearly term shares and their local-regression smooth.

The smooth is LOESS of degree 2 with span 0.75 and tricube weights, fitted
directly at each observed year (Cleveland and Devlin, 1988). Points that share
a year share their weight, so everything is computed from per-(term, year)
sums: the year-by-year table of one term has at most (years)^2 rows however
many documents there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959963984540054


def leading_year(label: Column) -> Column:
    """The integer formed by a label's leading digits; null if it starts otherwise."""
    return F.regexp_extract(label, r"^(\d+)", 1).try_cast("int")


def yearly_shares(cells: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``(year, term, count, year_total, share)`` for the given terms, zero years included.

    ``year_total`` sums all counts of the year over every term, so totals are
    taken before the term filter. The grid of observed years by observed terms
    is completed only for the chosen terms: each year row fans out over the
    short literal term list, and (year, term) pairs that already have a cell
    are removed with an anti join.
    """
    dated = cells.select(leading_year(F.col("document")).alias("year"), "term", "count").filter(
        F.col("year").isNotNull()
    )
    totals = dated.groupBy("year").agg(F.sum("count").cast("bigint").alias("year_total"))
    chosen = list(dict.fromkeys(terms))
    picked = dated.filter(F.col("term").isin(chosen))
    observed_terms = dated.select("term").filter(F.col("term").isin(chosen)).distinct()
    grid = (
        totals.select("year", F.explode(F.array(*[F.lit(t) for t in chosen])).alias("term"))
        # At most the caller's few chosen terms.
        .join(F.broadcast(observed_terms), "term", "left_semi")
        .join(picked.select("year", "term").distinct(), ["year", "term"], "left_anti")
        .withColumn("count", F.lit(0).cast("bigint"))
    )
    rows = picked.select("year", "term", "count").unionByName(grid.select("year", "term", "count"))
    return rows.join(totals, "year").select(
        "year",
        "term",
        "count",
        "year_total",
        (F.col("count") / F.col("year_total")).alias("share"),
    )


def share_slopes(cells: DataFrame) -> DataFrame:
    """``(term, n, years, slope)``: least-squares slope of every term's yearly share on the year.

    Every observed year is one point, with share 0 where the term is absent.
    Deviations from the mean year add up to 0, so years without the term add
    nothing to the slope's numerator and the grid of years and terms is never
    built. ``slope`` is null if only one year is observed.
    """
    dated = (
        cells.select(leading_year(F.col("document")).alias("year"), "term", "count")
        .filter(F.col("year").isNotNull())
        .groupBy("year", "term")
        .agg(F.sum("count").alias("count"))
    )
    totals = dated.groupBy("year").agg(F.sum("count").alias("total"))
    mean = totals.agg(F.avg("year")).scalar()
    spread = totals.agg(F.var_pop("year") * F.count("year")).scalar()
    part = (F.col("year") - mean) * F.col("count") / F.col("total")
    return (
        dated.join(totals, "year")
        .withColumn("part", part)
        .groupBy("term")
        .agg(F.sum("count").cast("bigint").alias("n"), F.count(F.lit(1)).alias("years"), F.sum("part").alias("part"))
        .select("term", "n", "years", F.try_divide("part", spread).alias("slope"))
    )


def _moments(points: DataFrame, span: float) -> DataFrame:
    """Per (term, x0): weighted moments of the local quadratic fit."""
    at_year = points.groupBy("term", "year").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("share").alias("sy"),
        F.sum(F.col("share") * F.col("share")).alias("syy"),
    )
    m = at_year.groupBy("term").agg(F.sum("cnt").alias("m"))
    centers = at_year.select("term", F.col("year").alias("x0"))
    pts = at_year.select("term", F.col("year").alias("x"), "cnt", "sy")
    pairs = centers.join(pts, "term").join(m, "term").withColumn(
        "d", F.abs(F.col("x") - F.col("x0")).cast("double")
    )
    by_distance = Window.partitionBy("term", "x0").orderBy("d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    q = F.floor(F.lit(span) * F.col("m"))
    pairs = pairs.withColumn("_within", F.sum("cnt").over(by_distance)).withColumn("q", q)
    h = pairs.filter((F.col("q") >= 1) & (F.col("_within") >= F.col("q"))).groupBy("term", "x0").agg(
        F.min("d").alias("h")
    )
    u = (F.col("x") - F.col("x0")).cast("double")
    w = F.pow(F.greatest(F.lit(0.0), 1 - F.pow(F.col("d") / F.col("h"), 3)), 3)
    weighted = pairs.join(h, ["term", "x0"], "left").withColumn(
        "w", F.when(F.col("h") > 0, w)
    ).withColumn("u", u)
    return weighted


def _fit(weighted: DataFrame) -> DataFrame:
    """Fitted value at x0 and the first row of the inverse normal matrix."""
    s = {
        k: F.sum(F.col("cnt") * F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}")
        for k in range(5)
    }
    t = {k: F.sum(F.col("w") * F.pow(F.col("u"), k) * F.col("sy")).alias(f"t{k}") for k in range(3)}
    fits = weighted.groupBy("term", "x0").agg(
        *s.values(),
        *t.values(),
        F.count(F.when(F.col("w") > 0, 1)).alias("support"),
        F.first("h").alias("h"),
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    c00 = s2 * s4 - s3 * s3
    c01 = -(s1 * s4 - s2 * s3)
    c02 = s1 * s3 - s2 * s2
    det = s0 * c00 + s1 * c01 + s2 * c02
    num = t0 * c00 - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    ok = (F.col("h") > 0) & (F.col("support") >= 3) & (det != 0)
    return fits.select(
        "term",
        F.col("x0").alias("year"),
        F.when(ok, num / det).alias("fitted"),
        F.when(ok, c00 / det).alias("_l0"),
        F.when(ok, c01 / det).alias("_l1"),
        F.when(ok, c02 / det).alias("_l2"),
    )


def loess(points: DataFrame, span: float = 0.75) -> DataFrame:
    """``(term, year, fitted)``: local quadratic fit of share on year at each observed year.

    For each year x0 of a term's m points, h is the distance to the
    floor(span * m)-th nearest point, weights are max(0, 1 - |(x - x0)/h|^3)^3
    and the fitted value is the intercept of the weighted least-squares
    quadratic in (x - x0). Null when h = 0 or the fit is singular.
    """
    return _fit(_moments(points, span)).select("term", "year", "fitted")


def loess_band(points: DataFrame, span: float = 0.75, z: float = Z_95) -> DataFrame:
    """``(term, year, fitted, se, lower, upper)``: the smooth with a pointwise band.

    The fit at x0 is linear in the shares, fitted = sum_i l_i y_i, so its
    standard error is sigma * sqrt(sum_i l_i^2). sigma^2 is the residual sum of
    squares over (m - nu), nu being the trace of the smoother (the l weight of
    each point at its own year). The band is fitted -/+ z * se.
    """
    weighted = _moments(points, span)
    fits = _fit(weighted)
    lw = weighted.join(fits.withColumnRenamed("year", "x0"), ["term", "x0"]).withColumn(
        "l", F.col("w") * (F.col("_l0") + F.col("_l1") * F.col("u") + F.col("_l2") * F.col("u") * F.col("u"))
    )
    spread = lw.groupBy("term", "x0").agg(F.sum(F.col("cnt") * F.col("l") * F.col("l")).alias("ll"))
    at_year = points.groupBy("term", "year").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("share").alias("sy"),
        F.sum(F.col("share") * F.col("share")).alias("syy"),
    )
    resid = at_year.join(fits, ["term", "year"]).select(
        "term",
        "cnt",
        (F.col("syy") - 2 * F.col("fitted") * F.col("sy") + F.col("cnt") * F.col("fitted") * F.col("fitted")).alias("rss"),
        (F.col("cnt") * F.col("_l0")).alias("nu"),
    )
    scale = resid.groupBy("term").agg(
        F.sum("rss").alias("rss"), F.sum("nu").alias("nu"), F.sum("cnt").alias("m")
    ).select("term", F.sqrt(F.try_divide(F.col("rss"), F.col("m") - F.col("nu"))).alias("sigma"))
    out = fits.join(spread.withColumnRenamed("x0", "year"), ["term", "year"], "left").join(scale, "term", "left")
    se = F.col("sigma") * F.sqrt(F.col("ll"))
    return out.select(
        "term",
        "year",
        "fitted",
        se.alias("se"),
        (F.col("fitted") - F.lit(z) * se).alias("lower"),
        (F.col("fitted") + F.lit(z) * se).alias("upper"),
    )
