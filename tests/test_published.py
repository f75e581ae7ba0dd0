"""Reading the published text layouts gives the same results as the tables.

The files are written here from the sf0.001 tables, in the published layouts
(tab-separated series files, header-named CSVs, a plain list).
"""

import pytest
from pyspark.sql import functions as F

from metroscope.plans import metrics, panel
from metroscope.sources import published


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def text_inputs(spark, data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    root = str(tmp_path_factory.mktemp("published"))

    def t(name):
        return spark.read.parquet(f"{src}/{name}.parquet")

    paths = {}
    for name in ("sm_area", "sm_series", "sm_observations"):
        path = f"{root}/{name}.txt"
        t(name).coalesce(1).write.option("sep", "\t").option("header", True).option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        paths[name] = path
    for name, headers in (("home_values", published.HOME_VALUE_HEADERS),
                          ("county_crosswalk", published.CROSSWALK_HEADERS),
                          ("pop_estimates", published.POPULATION_HEADERS)):
        path = f"{root}/{name}.csv"
        df = t(name).select(*[F.col(col).alias(h) for h, (col, _) in headers.items()])
        df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(path)
        paths[name] = path
    path = f"{root}/area_picks.txt"
    t("area_picks").select(F.col("line").alias("value")).coalesce(1).write.text(path)
    paths["area_picks"] = path
    out = f"{root}/tables"
    published.convert_published(spark, paths, out)
    return src, out


def test_published_layouts_give_the_same_panel(spark, text_inputs):
    src, converted = text_inputs
    assert _sorted(panel.metrics_panel(spark, converted)) == _sorted(panel.metrics_panel(spark, src))
    assert _sorted(metrics.population_metric(spark, converted)) == _sorted(metrics.population_metric(spark, src))


def test_observation_text_is_kept_as_published(spark, text_inputs):
    src, converted = text_inputs
    a = spark.read.parquet(f"{converted}/sm_observations.parquet")
    b = spark.read.parquet(f"{src}/sm_observations.parquet")
    assert a.count() == b.count()
    assert a.where(F.col("value") != F.trim("value")).count() == b.where(F.col("value") != F.trim("value")).count()
