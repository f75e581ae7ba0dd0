"""Jobs whose results are not stated as SQL, checked against brute-force versions."""

import math

import pytest
from pyspark.sql import functions as F

from metroscope.plans import approx, loads, metrics, models, storage


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def test_approx_median_pay_rank_is_close(spark, mid):
    pay = metrics.pay_values(spark, mid).values.select(
        "area_code", "year", (F.col("value") * 100).cast("long").alias("c")
    ).toPandas()
    got = {(r.area_code, r.year): (r.n, r.approx_median) for r in approx.approx_median_pay(spark, mid).collect()}
    groups = pay.groupby(["area_code", "year"])["c"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        values = sorted(values)
        n, value = got[key]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if round(v / 100.0, 2) == round(value, 2)]
        target = (n + 1) / 2
        assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0.5)


def test_approx_series_per_area_within_five_percent(spark, mid):
    raw = spark.read.parquet(f"{mid}/sm_observations.parquet")
    sid = F.trim("series_id")
    exact = {
        r.a: r.n
        for r in raw.where(F.length(sid) >= 20)
        .groupBy(F.substring(sid, 6, 5).cast("int").alias("a"))
        .agg(F.count_distinct(sid).alias("n"))
        .collect()
    }
    got = {r.area_code: r.approx_series for r in approx.approx_series_per_area(spark, mid).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        assert abs(got[a] - n) <= 0.05 * n


def test_regression_report_is_sweep_plus_two_feature_fit(spark, mid, tmp_path):
    report = storage.regression_report(spark, mid, out_path=str(tmp_path / "panel.csv"))
    rows = {(r.label, r.feature, r.slice): r for r in report.collect()}
    sweep = models.regression_sweep(spark, mid).collect()
    assert len(rows) == len(sweep) + 1
    for s in sweep:
        r = rows[(s.label, s.feature, s.slice)]
        assert r.n == s.n
        if s.coefficient is None:
            assert r.coefficients is None
        else:
            assert math.isclose(r.coefficients[0], s.coefficient, rel_tol=1e-12)
    two = models.population_two_feature_fit(spark, mid).first()
    r = rows[("population", "total_employment+median_hourly_income", "train_split")]
    assert r.n == two.n and r.coefficients == pytest.approx([two.coef_employment, two.coef_pay], rel=1e-12)


def test_employment_rejects_are_unreadable_rows_of_employment_series(spark, mid):
    rejects = metrics.employment_rejects(spark, mid)
    quarantine = loads.observation_quarantine(spark, mid)
    from metroscope.operators.series import employment_series

    series = employment_series(loads.load_series_catalog(spark, mid)).select("series_id")
    expected = quarantine.where(F.col("year").between(2010, 2017)).join(
        series.withColumnRenamed("series_id", "_s"), F.trim("series_id") == F.col("_s"), "left_semi"
    )
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, expected.collect()))
