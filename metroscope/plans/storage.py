"""Stored forms of the metrics and the panel, read back for later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.plans.metrics import employment_and_pay, june_home_value, population_metric
from metroscope.plans.panel import metrics_panel
from metroscope.session import cut_lineage, fresh_folder
from metroscope.sources.sinks import read_panel_csv, read_table_at, write_panel_csv, write_table

METRIC_VALUES = {
    "employment": "employment",
    "home_value": "home_value",
    "population": "population",
    "median_pay": "median_pay",
}


def metric_tables(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    """The four yearly metrics for all areas.

    Employment and pay come from one pass over the observations, materialised
    once (one row per area and year) so that writing both does not read the
    observation table twice.
    """
    emp_pay = cut_lineage(employment_and_pay(spark, data_dir, config))
    return {
        "employment": emp_pay.where(F.col("employment").isNotNull()).select("area_code", "year", "employment"),
        "home_value": june_home_value(spark, data_dir, config),
        "population": population_metric(spark, data_dir, config),
        "median_pay": emp_pay.where(F.col("median_pay").isNotNull()).select("area_code", "year", "median_pay"),
    }


def store_metric_tables(
    tables: dict[str, DataFrame], root: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write each metric as its own typed table ``root/<metric>``."""
    paths = {}
    for name, df in tables.items():
        typed = df.select(
            F.col("area_code").cast("int").alias("area_code"),
            F.col("year").cast("int").alias("year"),
            F.col(METRIC_VALUES[name]).cast("long").alias("value"),
        )
        paths[name] = write_table(typed, f"{root}/{name}", mode=mode)
    return paths


def read_metric_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Stored metrics read back as one long table (metric, area_code, year, value)."""
    out = None
    for name, path in paths.items():
        part = read_table_at(spark, path).select(F.lit(name).alias("metric"), "area_code", "year", "value")
        out = part if out is None else out.unionByName(part)
    return out


def store_metrics(
    spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Store the four yearly metrics and read them back.

    ``out_root`` defaults to a new folder under the session's checkpoint folder.
    """
    root = out_root or fresh_folder(spark, "metrics")
    paths = store_metric_tables(metric_tables(spark, data_dir, config), root)
    return read_metric_tables(spark, paths)


def panel_csv_round_trip(
    spark: SparkSession, data_dir: str, out_path: str | None = None, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Write the panel as one headered CSV and read it back with the fixed schema."""
    path = out_path or f"{fresh_folder(spark, 'panel')}/panel.csv"
    write_panel_csv(metrics_panel(spark, data_dir, config), path)
    return read_panel_csv(spark, path)


def regression_report(
    spark: SparkSession, data_dir: str, out_path: str | None = None, config: StudyConfig = DEFAULT
) -> DataFrame:
    """The 95 sweep fits and the two-feature fit, run on the panel read back from CSV."""
    from metroscope.plans.models import report_fits

    panel = panel_csv_round_trip(spark, data_dir, out_path, config)
    return report_fits(panel, config)
