"""How the growth of one panel measure goes with that of another."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.functions.growth import pct_change

# Short names of the panel's measures.
NAMES = {"employment": "total_employment", "home_value": "median_single_home", "median_pay": "median_hourly_income", "population": "total_population"}
LAGS = (0, 1, 2, 3)


def in_year(column: str, offset: int) -> Column:
    """A metro's value ``offset`` calendar years away; null when the panel lacks that year."""
    year = Window.partitionBy("metro_code").orderBy("year").rangeBetween(offset, offset)
    return F.first(column).over(year)


def calendar_growth(panel: DataFrame) -> DataFrame:
    """``metro_code``, ``year`` and the growth in percent of each measure since the calendar year before."""
    return panel.select("metro_code", "year", *[pct_change(F.col(c), in_year(c, -1)).alias(name) for name, c in NAMES.items()])


def correlation(a: str, b: str) -> Column:
    """Aggregate: Pearson correlation, null for fewer than two rows or a constant side."""
    varied = (F.count("*") >= 2) & (F.min(a) != F.max(a)) & (F.min(b) != F.max(b))
    return F.when(varied, F.covar_pop(a, b) / F.when(varied, F.stddev_pop(a) * F.stddev_pop(b)))


def lead_lag(growth: DataFrame) -> DataFrame:
    """For every two measures and lag: how a metro's growth goes with the other measure's growth some years later.

    ``growth`` is the output of :func:`calendar_growth`.  Always a row for each
    leader, follower and lag, also where no metro has both.
    """
    spark: SparkSession = growth.sparkSession
    lagged = growth.select("*", *[in_year(name, -lag).alias(f"{name}_{lag}") for name in NAMES for lag in LAGS])
    cases = [(a, b, lag) for a in NAMES for b in NAMES if a != b for lag in LAGS]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("leader"), F.lit(b).alias("follower"), F.lit(lag).alias("lag_years"), F.col(f"{a}_{lag}").alias("x"), F.col(b).alias("y"))
        for a, b, lag in cases]))
    found = lagged.select(pairs.alias("p")).select("p.*").where("x is not null and y is not null").groupBy("leader", "follower", "lag_years").agg(
        F.count("*").alias("n"), correlation("x", "y").alias("corr"))
    grid = spark.createDataFrame(cases, "leader string, follower string, lag_years int")
    return grid.join(found, ["leader", "follower", "lag_years"], "left").select(
        "leader", "follower", "lag_years", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr")


def _weighed(cov: np.ndarray, varies: np.ndarray, target: int, factors: list[int], reg_param: float) -> tuple[np.ndarray, float]:
    """Coefficients of a ridge fit on these factors, 0 for those that never vary, and its r2, from covariances."""
    used = [f for f in factors if varies[f]]
    c = cov[np.ix_(used, used)]
    penalty = reg_param / np.sqrt(cov[target, target]) * np.diag(np.diag(c))
    b = np.linalg.solve(c + penalty, cov[used, target])
    effects = np.zeros(len(cov))
    effects[used] = b
    return effects, float((2 * b @ cov[used, target] - b @ c @ b) / cov[target, target])


def growth_factors(growth: DataFrame, targets: tuple[str, ...] = ("home_value", "population"), reg_param: float = 0.3) -> DataFrame:
    """How much each measure's growth adds to that of a target when all are weighed together.

    Growth is taken relative to the mean of the year, over the metros that have all
    four measures.  One aggregation gathers their covariances in a single row, from
    which each fit, with all three factors or without one of them, is solved
    directly.  A factor that never differs within a year has no effect.
    """
    names = list(NAMES)
    year = Window.partitionBy("year")
    complete = growth.where(" and ".join(f"{n} is not null" for n in names))
    centred = complete.select(
        *[(F.col(n) - F.avg(n).over(year)).alias(n) for n in names],
        *[(F.min(n).over(year) != F.max(n).over(year)).alias(f"{n}_varies") for n in names])
    found = centred.agg(
        F.count("*").alias("n"), F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("cov"),
        F.array(*[F.bool_or(f"{n}_varies") for n in names]).alias("varies")).first()
    rows = []
    for target in targets:
        t = names.index(target)
        factors = [i for i in range(len(names)) if i != t]
        known = bool(found.n) and found.varies[t]
        if known:
            cov, varies = np.array(found.cov).reshape(len(names), -1), np.array(found.varies)
            effects, r2 = _weighed(cov, varies, t, factors, reg_param)
        for f in factors:
            share = r2 - _weighed(cov, varies, t, [g for g in factors if g != f], reg_param)[1] if known else None
            rows.append((target, names[f], found.n, float(effects[f]) if known else None, r2 if known else None, share))
    return growth.sparkSession.createDataFrame(rows, "target string, factor string, n long, effect double, r2 double, own_share double")
