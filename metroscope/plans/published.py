"""Study results that are stored as they are computed.

Each job writes its result, the reports that go with it and the rows it had to
reject under ``out_root`` (default: a new folder under the checkpoint folder),
refuses to overwrite what is there, and returns the result as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroscope.config import DEFAULT, StudyConfig
from metroscope.plans import study
from metroscope.plans.study import StudyRun
from metroscope.session import fresh_folder
from metroscope.sources import observations as obs
from metroscope.sources.sinks import read_panel_csv
from metroscope.sources.tables import read_table

SELECTED = ("area_code", "label", "year")


def _run(spark: SparkSession, data_dir: str, out_root: str | None, config: StudyConfig, selection: bool = False) -> StudyRun:
    return StudyRun(spark, data_dir, out_root or fresh_folder(spark, "results"), config, selection)


def load_observations(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Validated observations; also stores the unreadable rows and the counts of the load.

    The raw table is read once: all three outputs come from one stored reduction of it.
    """
    run = _run(spark, data_dir, out_root, config)
    path = fresh_folder(spark, "load")
    obs.settle(read_table(spark, data_dir, "sm_observations")).write.parquet(path)
    settled = spark.read.parquet(path)
    run.write("load", "observations/valid", obs.settled_valid(settled))
    run.write("load", "observations/quarantine", obs.settled_quarantine(settled))
    run.write("load", "observations/counts", obs.settled_counts(settled))
    return run.read("observations/valid")


def annual_employment(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Yearly employment per area; also stores the rejected observation rows."""
    run = _run(spark, data_dir, out_root, config)
    study.store_employment(run)
    return run.read("employment/all")


def median_hourly_pay(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Median hourly pay per area and year; also stores the rejected observation rows."""
    run = _run(spark, data_dir, out_root, config)
    study.store_employment(run)
    study.step_median_pay(run)
    return run.read("median_pay/all")


def _ranked(run: StudyRun, step: str) -> DataFrame:
    study.STEP_FUNCTIONS[step](run)
    return run.read(f"{step}/top").unionByName(run.read(f"{step}/bottom"))


def _selected(run: StudyRun, step: str, *columns: str) -> DataFrame:
    study.STEP_FUNCTIONS[step](run)
    return run.read(f"{step}/selected").select(*SELECTED, *columns)


def employment_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Fastest- and slowest-growing employment areas; stores all employment reports."""
    return _ranked(_run(spark, data_dir, out_root, config), "employment")


def housing_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Fastest- and slowest-rising home values; stores all housing reports."""
    return _ranked(_run(spark, data_dir, out_root, config), "housing")


def population_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Fastest- and slowest-growing populations; stores all population reports."""
    return _ranked(_run(spark, data_dir, out_root, config), "population")


def employment_selected_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Employment and growth of the areas a user lists; stores all employment reports."""
    run = _run(spark, data_dir, out_root, config, True)
    return _selected(run, "employment", "employment", "yearly_growth_pct", "cumulative_growth_pct")


def housing_selected_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """June home values and growth of the areas a user lists; stores all housing reports."""
    run = _run(spark, data_dir, out_root, config, True)
    return _selected(run, "housing", "home_value", "yearly_growth_pct", "total_growth_pct")


def population_selected_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Populations and growth of the areas a user lists; stores all population reports."""
    run = _run(spark, data_dir, out_root, config, True)
    return _selected(run, "population", "population", "yearly_growth_pct", "total_growth_pct")


def _panel(run: StudyRun) -> DataFrame:
    for store in (study.store_employment, study.store_housing, study.store_population, study.step_median_pay, study.step_panel):
        store(run)
    return read_panel_csv(run.spark, run.path("panel/panel.csv"))


def metrics_panel(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """The area-by-year panel, stored as one headered CSV beside its four metrics."""
    return _panel(_run(spark, data_dir, out_root, config))


def regression_report(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """All fits of the study; stores them, the two-feature summary and the holdout predictions."""
    run = _run(spark, data_dir, out_root, config)
    _panel(run)
    study.step_models(run)
    return run.read("models/fits")


def population_holdout_predictions(spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT) -> DataFrame:
    """Actual and predicted population of the holdout rows; stores them and the fits."""
    run = _run(spark, data_dir, out_root, config)
    _panel(run)
    study.step_models(run)
    return run.read("models/holdout_predictions")
