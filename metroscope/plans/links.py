"""What goes with rising home prices and populations: job mix, growth of other measures, and a forecast."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators import industries, links
from metroscope.plans.metrics import june_home_value
from metroscope.plans.panel import metrics_panel
from metroscope.session import cut_lineage, fresh_folder
from metroscope.sources import catalog
from metroscope.sources.sinks import write_table
from metroscope.sources.tables import read_table

TARGETS = {"home_value": "median_single_home", "population": "total_population"}
#: Parts that metros are dealt into; each part's forecast comes from a model of the others.
FOLDS = 4


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return catalog.series_catalog(read_table(spark, data_dir, "sm_series")), read_table(spark, data_dir, "sm_observations")


def job_mix_and_home_value(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """For each supersector and year, how its share of a metro's jobs goes with the home value."""
    shares = industries.job_shares(*_inputs(spark, data_dir), config)
    return shares.join(june_home_value(spark, data_dir, config), ["area_code", "year"]).groupBy("supersector_code", "year").agg(
        F.count("*").alias("n"), F.avg("share").alias("mean_share_pct"), links.correlation("share", "home_value").alias("corr"))


def industry_totals_check(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Whether the jobs of each industry's parts add up to its own."""
    return industries.totals_against_parts(industries.yearly_industry_jobs(*_inputs(spark, data_dir), config))


def growth_lead_lag(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """How growth in one measure goes with growth in another up to three years later."""
    return links.lead_lag(links.calendar_growth(metrics_panel(spark, data_dir, config)))


def growth_factors(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """How much the growth of jobs, pay and the other measure each add to that of home values and population."""
    return links.growth_factors(links.calendar_growth(metrics_panel(spark, data_dir, config)), reg_param=config.reg_param)


def forecast_rows(panel: DataFrame, target: str) -> tuple[DataFrame, list[str]]:
    """Panel rows with a next calendar year: whether the target ``rose``, the metro's ``fold`` and the factors' names.

    The factors are the metro's growth since the year before (0 where there is
    none, with a mark) and the year itself, which carries nationwide swings.
    """
    nxt = links.in_year(TARGETS[target], 1)
    rows = links.calendar_growth(panel).join(panel.select("metro_code", "year", (nxt > F.col(TARGETS[target])).alias("rose")), ["metro_code", "year"])
    years = [r.year for r in panel.select("year").distinct().orderBy("year").collect()]  # as many as the study has
    factors = {f"{n}_growth": F.coalesce(n, F.lit(0.0)) for n in links.NAMES}
    factors |= {"no_growth": F.col(target).isNull().cast("double")} | {f"year_{y}": (F.col("year") == y).cast("double") for y in years}
    rows = rows.where("rose is not null").select(
        F.lit(target).alias("target"), "metro_code", "year", "rose", F.col("rose").cast("double").alias("label"),
        F.pmod(F.xxhash64("metro_code"), F.lit(FOLDS)).alias("fold"), *[c.alias(n) for n, c in factors.items()])
    return rows, list(factors)


def forecast(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts of a rise for every panel row with a next year, and the ``weight`` of each factor in them.

    All rows of a metro are in one fold, whose model is trained on the other folds
    only.  A weight is the factor's coefficient times its standard deviation, averaged over the models.
    """
    panel = cut_lineage(panel)
    forecasts, weights = [], []
    for target in TARGETS:
        rows, factors = forecast_rows(panel, target)
        rows = cut_lineage(VectorAssembler(inputCols=factors, outputCol="features").transform(rows))
        sizes = {r.fold: (r.n, r.rises) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("rises")).collect()}
        spread = rows.agg(*[F.coalesce(F.stddev_pop(f), F.lit(0.0)).alias(f) for f in factors]).first()
        models = []
        for fold in range(FOLDS):
            n, rises = (sum(size[i] for other, size in sizes.items() if other != fold) for i in range(2))
            judged = rows.where(F.col("fold") == fold)
            if 0 < rises < n:
                model = LogisticRegression(regParam=0.01, maxIter=50).fit(rows.where(F.col("fold") != fold))
                models.append(model.coefficients.toArray())
                chance = vector_to_array("probability")[1]
                judged = model.transform(judged)
            else:  # only rises, only falls or nothing to learn from
                chance = F.lit((rises + 1) / (n + 2))
            forecasts.append(judged.select("target", "metro_code", "year", "rose", chance.alias("prob_rise")))
        weights += [(target, f, float(sum(m[i] for m in models) / len(models) * spread[f]) if models else 0.0) for i, f in enumerate(factors)]
    out = forecasts[0]
    for part in forecasts[1:]:
        out = out.unionByName(part)
    weights = panel.sparkSession.createDataFrame(weights, "target string, factor string, weight double")
    return out.withColumn("predicted_rise", F.col("prob_rise") >= 0.5), weights


def growth_direction_forecast(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Whether home value and population of each metro will rise next year, by models of other metros.

    Also stores the factors' weights under ``out_root`` (default: a new folder
    under the checkpoint folder) as ``weights``.
    """
    found, weights = forecast(metrics_panel(spark, data_dir, config))
    write_table(weights, f"{out_root or fresh_folder(spark, 'forecast')}/weights")
    return found
