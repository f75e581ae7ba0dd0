"""The study's regression models over the panel.

The 95 one-feature fits (and the per-area and per-year variants) each run as
a single grouped aggregation of moments; the two-feature population model is
solved the same way on a reproducible 90/10 split, and also trained with
MLlib's iterative solver as the study configures it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.hashing import split_bucket
from metroscope.operators import ridge
from metroscope.operators.panel import rescale, slice_memberships, slice_names
from metroscope.plans.panel import metrics_panel
from metroscope.session import cut_lineage

FIT_OUT = ("label", "feature", "n", "coefficient", "intercept", "r2", "rmse")


def rescaled_panel(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Panel rows in model units, once for each label."""
    return rescale(metrics_panel(spark, data_dir, config))


def panel_slices(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Which panel rows each of the sweep's slices keeps."""
    panel = metrics_panel(spark, data_dir, config)
    return slice_memberships(panel, config).select("slice", "metro_code", "year")


def spec_grid(spark: SparkSession, config: StudyConfig = DEFAULT, slices: list[str] | None = None) -> DataFrame:
    """Every (label, feature, slice) the sweep reports, fixed by the configuration."""
    slices = slice_names(config) if slices is None else slices
    rows = [(label, feature, s) for s in slices for label, feature in config.sweep_pairs]
    return spark.createDataFrame(rows, "label string, feature string, slice string")


def _complete(fits: DataFrame, grid: DataFrame) -> DataFrame:
    """Fits for every spec; a spec whose slice is empty gets n = 0 and null statistics.

    The fits hold at most one row per spec, a number fixed by the
    configuration (pairs x slices), so they are broadcast to the grid.
    """
    joined = grid.join(F.broadcast(fits), ["label", "feature", "slice"], "left")
    return joined.select(
        "label", "feature", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        "coefficient", "intercept", "r2", "rmse", "slice",
    )


def sweep_fits(panel: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """The 95 one-feature ridge fits as one aggregation over (label, feature, slice)."""
    rows = ridge.pair_rows(rescale(slice_memberships(panel, config)), config.sweep_pairs, ("slice",))
    fits = ridge.grouped_fits(rows, ("label", "feature", "slice"), config.reg_param)
    return _complete(fits, spec_grid(panel.sparkSession, config))


def regression_sweep(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Five label-feature pairs over nineteen slices of the panel."""
    return sweep_fits(metrics_panel(spark, data_dir, config), config)


def regression_sweep_scaled_caps(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """The price-cap slices with the cap compared to the already-scaled home value."""
    scaled = rescale(metrics_panel(spark, data_dir, config))
    tags = [
        F.when(F.col("median_single_home") < cap, F.lit(f"scaled_lt_{cap}")) for cap in config.price_caps
    ]
    sliced = scaled.select("*", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("slice"))
    rows = ridge.pair_rows(sliced, config.sweep_pairs, ("slice",))
    fits = ridge.grouped_fits(rows, ("label", "feature", "slice"), config.reg_param)
    grid = spec_grid(spark, config, [f"scaled_lt_{cap}" for cap in config.price_caps])
    return _complete(fits, grid)


def _grouped(spark: SparkSession, data_dir: str, key: str, config: StudyConfig) -> DataFrame:
    panel = metrics_panel(spark, data_dir, config).where(F.col("median_single_home") > 0)
    rows = ridge.pair_rows(rescale(panel), config.sweep_pairs, (key,))
    return ridge.grouped_fits(rows, ("label", "feature", key), config.reg_param).select(*FIT_OUT, key)


def per_area_ridge_fits(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """The five one-feature fits run separately for every metro of the panel."""
    return _grouped(spark, data_dir, "metro_code", config)


def per_year_ridge_fits(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """The five one-feature fits run separately for every panel year, across metros."""
    return _grouped(spark, data_dir, "year", config)


# ---------------------------------------------------------------- two-feature model


def split(panel: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Adds ``is_train``: a seeded md5 bucket of (metro, year) below ``train_percent``."""
    bucket = split_bucket(config.split_seed, F.col("metro_code"), F.col("year"))
    return panel.withColumn("is_train", bucket < config.train_percent)


def holdout_split(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Reproducible 90/10 split of the panel rows."""
    return split(metrics_panel(spark, data_dir, config), config).select("metro_code", "year", "is_train")


def _population_rows(panel: DataFrame) -> DataFrame:
    return panel.select(
        "metro_code", "year", "is_train",
        (F.col("total_population") / 10000).alias("y"),
        F.col("total_employment").alias("x1"),
        F.col("median_hourly_income").alias("x2"),
    )


def two_feature_fit(panel: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Population (tens of thousands) on jobs and pay over the training rows."""
    rows = _population_rows(split(panel, config)).where("is_train")
    fit = rows.agg(*ridge.two_feature_moments("x1", "x2", "y")).select(
        *ridge.two_feature_fit(config.reg_param)
    )
    return fit.select(
        "n", F.col("coef_1").alias("coef_employment"), F.col("coef_2").alias("coef_pay"),
        "intercept", "r2", "rmse",
    )


def population_two_feature_fit(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Population on jobs and pay over the training split of the panel."""
    return two_feature_fit(metrics_panel(spark, data_dir, config), config)


def holdout_predictions(panel: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Actual and predicted population of the holdout rows.

    The panel (one row per metro and year) is materialised once in the
    checkpoint folder, as both the fit and the holdout rows read it.  The
    one-row model enters the prediction as a scalar subquery, evaluated once,
    so no join is needed.
    """
    panel = cut_lineage(panel)
    model = two_feature_fit(panel, config).select(
        F.struct("intercept", "coef_employment", "coef_pay")
    ).scalar()
    test = _population_rows(split(panel, config)).where(~F.col("is_train"))
    predicted = (
        model.getField("intercept")
        + model.getField("coef_employment") * F.col("x1")
        + model.getField("coef_pay") * F.col("x2")
    )
    return test.select("metro_code", "year", F.col("y").alias("actual"), predicted.alias("predicted"))


def population_holdout_predictions(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Actual and predicted population of the panel's holdout rows."""
    return holdout_predictions(metrics_panel(spark, data_dir, config), config)


def iterative_fit(panel: DataFrame, config: StudyConfig = DEFAULT, max_iter: int = 100) -> DataFrame:
    """The two-feature fit as MLlib trains it, in at most ``max_iter`` rounds of reweighted least squares.

    A feature without variation gets the coefficient 0, and so do both when the
    label has none or there are no rows.  Training statistics of the returned
    coefficients come from one aggregation of the same rows.  The panel (one row
    per metro and year) is stored once, as training and statistics both read it.
    """
    rows = _population_rows(split(cut_lineage(panel), config)).where("is_train")
    stats = cut_lineage(rows.agg(*ridge.two_feature_moments("x1", "x2", "y")))
    found = stats.first()
    varied = [x for x in ("x1", "x2") if not found[f"{x}_const"]]
    coefficients, iterations = {"x1": 0.0, "x2": 0.0}, 0
    if found.n and not found.y_const and varied:
        model = GeneralizedLinearRegression(
            family="gaussian", link="identity", featuresCol="features", labelCol="y", regParam=config.reg_param, maxIter=max_iter,
        ).fit(VectorAssembler(inputCols=varied, outputCol="features").transform(rows))
        coefficients.update(zip(varied, map(float, model.coefficients)))
        iterations = model.summary.numIterations
    b1, b2 = F.lit(coefficients["x1"]), F.lit(coefficients["x2"])
    return stats.select(
        F.col("n").cast("long").alias("n"),
        b1.alias("coef_employment"),
        b2.alias("coef_pay"),
        *ridge.fit_statistics(b1, b2),
        F.lit(iterations).cast("int").alias("iterations"),
    ).select("n", "coef_employment", "coef_pay", "intercept", "r2", "rmse", "iterations")


def population_fit_iterative(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """The two-feature population fit found by bounded iterative optimisation."""
    return iterative_fit(metrics_panel(spark, data_dir, config), config)


def report_fits(panel: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """The 95 sweep fits plus the two-feature population fit, in one table."""
    sweep = sweep_fits(panel, config).select(
        "label", "feature", "slice", "n",
        F.when(F.col("coefficient").isNotNull(), F.array("coefficient"))
        .otherwise(F.lit(None).cast("array<double>")).alias("coefficients"),
        "intercept", "r2", "rmse",
    )
    two = two_feature_fit(panel, config).select(
        F.lit("population").alias("label"),
        F.lit("total_employment+median_hourly_income").alias("feature"),
        F.lit("train_split").alias("slice"),
        "n",
        F.when(F.col("coef_employment").isNotNull(), F.array("coef_employment", "coef_pay"))
        .otherwise(F.lit(None).cast("array<double>")).alias("coefficients"),
        "intercept", "r2", "rmse",
    )
    return sweep.unionByName(two)
