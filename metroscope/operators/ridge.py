"""Ridge regression as a grouped aggregation.

A standardised ridge fit with an intercept depends on the data only through
its first and second moments.  So any number of small fits - one per slice,
per area, per year - is one ``groupBy(...).agg`` of means, variances and
covariances, followed by closed-form column arithmetic.  Spark combines the
moments map-side; nothing is collected and the number of jobs does not grow
with the number of fits.

With population moments, lambda the penalty and sy the label's standard
deviation (the label is standardised as well as the features):

    one feature:   b = cov(x, y) / (var(x) * (1 + lambda / sy))
    two features:  (C + (lambda / sy) diag(C)) b = c
    intercept = mean(y) - b . mean(x)
    mse  = var(y) - 2 b . c + b' C b,   rmse = sqrt(max(mse, 0))
    r2   = 1 - mse / var(y)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_COLUMNS = ("n", "coefficient", "intercept", "r2", "rmse")


def moments(x: str, y: str) -> list[Column]:
    """Aggregates a one-feature fit needs."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        (F.min(x) == F.max(x)).alias("x_const"),
        (F.min(y) == F.max(y)).alias("y_const"),
    ]


def one_feature_fit(reg_param: float) -> list[Column]:
    """Fit columns from the output of :func:`moments`."""
    n, vx, vy, cxy = F.col("n"), F.col("vx"), F.col("vy"), F.col("cxy")
    sy = F.sqrt(vy)
    degenerate = F.col("x_const") | F.col("y_const")
    b = F.when(n == 0, F.lit(None).cast("double")).when(degenerate, F.lit(0.0)).otherwise(
        cxy / (vx * (F.lit(1.0) + F.lit(float(reg_param)) / sy))
    )
    mse = vy - F.lit(2.0) * b * cxy + b * b * vx
    intercept = F.col("my") - b * F.col("mx")
    r2 = F.when(F.col("y_const"), F.lit(None).cast("double")).otherwise(F.lit(1.0) - mse / vy)
    rmse = F.when(F.col("y_const"), F.lit(0.0)).otherwise(F.sqrt(F.greatest(mse, F.lit(0.0))))
    return [
        n.cast("long").alias("n"),
        b.alias("coefficient"),
        intercept.alias("intercept"),
        F.when(n > 0, r2).alias("r2"),
        F.when(n > 0, rmse).alias("rmse"),
    ]


def pair_rows(scaled: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, label-feature pair) with columns ``x`` and ``y``.

    ``scaled`` is the output of ``panel.rescale``: one row per label view.
    Label names map to panel measures: housing -> median_single_home,
    population -> total_population.
    """
    label_measure = {"housing": "median_single_home", "population": "total_population"}
    choices = [
        F.when(
            F.col("label") == label,
            F.struct(
                F.lit(feature).alias("feature"),
                F.col(feature).alias("x"),
                F.col(label_measure[label]).alias("y"),
            ),
        )
        for label, feature in pairs
    ]
    picked = F.explode(F.filter(F.array(*choices), lambda c: c.isNotNull())).alias("_p")
    return scaled.select("label", *keep, picked).select(
        "label", *keep, "_p.feature", "_p.x", "_p.y"
    )


def grouped_fits(rows: DataFrame, keys: Sequence[str], reg_param: float) -> DataFrame:
    """One fit per group of ``rows`` (which carry ``x`` and ``y``)."""
    return rows.groupBy(*keys).agg(*moments("x", "y")).select(*keys, *one_feature_fit(reg_param))


def two_feature_moments(x1: str, x2: str, y: str) -> list[Column]:
    """Aggregates a two-feature fit needs: count, means, variances, covariances, constancy flags."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("c11"),
        F.var_pop(x2).alias("c22"),
        F.covar_pop(x1, x2).alias("c12"),
        F.covar_pop(x1, y).alias("c1y"),
        F.covar_pop(x2, y).alias("c2y"),
        F.var_pop(y).alias("vy"),
        (F.min(x1) == F.max(x1)).alias("x1_const"),
        (F.min(x2) == F.max(x2)).alias("x2_const"),
        (F.min(y) == F.max(y)).alias("y_const"),
    ]


def fit_statistics(b1: Column, b2: Column) -> list[Column]:
    """Intercept, r2 and rmse of coefficients ``b1, b2`` from two-feature moments."""
    c11, c22, c12, c1y, c2y, vy = (F.col(c) for c in ("c11", "c22", "c12", "c1y", "c2y", "vy"))
    mse = vy - F.lit(2.0) * (b1 * c1y + b2 * c2y) + (b1 * b1 * c11 + F.lit(2.0) * b1 * b2 * c12 + b2 * b2 * c22)
    return [
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        F.when(F.col("y_const") | (F.col("n") == 0), F.lit(None).cast("double"))
        .otherwise(F.lit(1.0) - mse / vy)
        .alias("r2"),
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(F.col("y_const"), F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(mse, F.lit(0.0))))
        .alias("rmse"),
    ]


def two_feature_fit(reg_param: float) -> list[Column]:
    """Coefficients and statistics from :func:`two_feature_moments`.

    Solves the 2x2 penalised normal equations in closed form.  A feature with
    zero variance gets coefficient 0 and the other is fitted alone; a
    constant label gives zero coefficients.
    """
    c11, c22, c12, c1y, c2y = (F.col(c) for c in ("c11", "c22", "c12", "c1y", "c2y"))
    k = F.lit(float(reg_param)) / F.sqrt(F.col("vy"))
    a11 = c11 * (F.lit(1.0) + k)
    a22 = c22 * (F.lit(1.0) + k)
    det = a11 * a22 - c12 * c12
    x1c, x2c = F.col("x1_const"), F.col("x2_const")
    zero = F.lit(0.0)
    b1 = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(F.col("y_const") | x1c, zero)
        .when(x2c, c1y / a11)
        .otherwise((a22 * c1y - c12 * c2y) / det)
    )
    b2 = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(F.col("y_const") | x2c, zero)
        .when(x1c, c2y / a22)
        .otherwise((a11 * c2y - c12 * c1y) / det)
    )
    return [
        F.col("n").cast("long").alias("n"),
        b1.alias("coef_1"),
        b2.alias("coef_2"),
        *fit_statistics(b1, b2),
    ]
