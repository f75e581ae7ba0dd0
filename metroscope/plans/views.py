"""The study's results as temporary views, for use from Spark SQL.

``register_views(spark, data_dir)`` names each job's DataFrame after the job,
so analysts can write, for example::

    spark.sql("SELECT year, avg(total_employment) FROM metrics_panel GROUP BY year")

Views are lazy: nothing runs until a query reads them, and Catalyst plans each
SQL query together with the jobs it reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from metroscope.config import DEFAULT, StudyConfig
from metroscope.plans import growth, loads, metrics, models, panel

def _without_config(job):
    return lambda spark, data_dir, config: job(spark, data_dir)


VIEWS = {
    "area_names": _without_config(loads.load_area_names),
    "observations": _without_config(loads.load_observations),
    "metro_names": _without_config(metrics.metro_names),
    "annual_employment": metrics.annual_employment,
    "median_hourly_pay": metrics.median_hourly_pay,
    "june_home_value": metrics.june_home_value,
    "population_metric": metrics.population_metric,
    "yearly_growth_all": growth.yearly_growth_all,
    "total_growth_ranked": growth.total_growth_ranked,
    "metrics_panel": panel.metrics_panel,
    "regression_sweep": models.regression_sweep,
}


def register_views(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT, prefix: str = ""
) -> list[str]:
    """Register every view in ``VIEWS`` (optionally prefixed); returns their names."""
    names = []
    for name, job in VIEWS.items():
        job(spark, data_dir, config).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
