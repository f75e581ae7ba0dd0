"""End to end on a small invented study: twelve metros over 2010-2017.

Every input is generated from closed formulas, so the expected panel, the
rankings and the fits are known exactly.  All names and numbers are made up
for the test.
"""

import datetime
import statistics

import pytest
from pyspark.sql import functions as F

from metroscope.config import StudyConfig
from metroscope.plans import audits, metrics, models, panel, reports

AREAS = range(1, 13)
YEARS = range(8)


def code(i):
    return 10000 + 10 * i


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    _write(spark, root, "sm_area", [(code(i), f"Town{i}, ZZ") for i in AREAS], "area_code bigint, area_name string")
    series, obs = [], []
    for i in AREAS:
        sid = f"SMS01{code(i)}0000000001"
        series.append((sid, 1, code(i), 0, 0, 1, "S", 2017, None, 2010, "M01", 2017, "M12"))
        for t in YEARS:
            for mth in range(1, 13):
                thousands = 100 + 10 * i + (i - 6) * t
                obs.append((sid, 2010 + t, f"M{mth:02d}", f"{thousands}.{mth}" if mth < 10 else f"{thousands + 1}.{mth - 10}", None))
        for k in range(1, 5):
            pid = f"SMU01{code(i)}{10 * k}00000003"
            series.append((pid, 1, code(i), 10 * k, 10 * k * 1000000, 3, "U", 2017, None, 2010, "M01", 2017, "M13"))
            for t in YEARS:
                pay = 15.75 + i / 2 + t / 2 + 3 * k
                obs.append((pid, 2010 + t, "M13", f"{pay:.2f}", None))
    _write(spark, root, "sm_series", series,
           "series_id string, state_code int, area_code int, supersector_code int, industry_code int, "
           "data_type_code int, seasonal string, benchmark_year int, footnote_codes string, begin_year int, "
           "begin_period string, end_year int, end_period string")
    _write(spark, root, "sm_observations", obs,
           "series_id string, year int, period string, value string, footnote_codes string")
    hv = [
        (datetime.date(2010 + t, 6, 30), str(code(i)), None, 100000 + 10000 * i + 1500 * (i - 4) * t + 100 * t * t, None, None)
        for i in AREAS for t in YEARS
    ]
    _write(spark, root, "home_values", hv,
           "date date, region_name string, zhvi_all_homes bigint, zhvi_single_family bigint, zhvi_condo bigint, zri_all_homes bigint")
    cw = [(1000 + i, 1, i, f"County{i}", "ZZ", f"01{i:03d}", f"Town{i}", str(code(i)), f"Town{i}, ZZ") for i in AREAS]
    _write(spark, root, "county_crosswalk", cw,
           "county_region_id bigint, state_fips int, county_fips int, county_name string, state_name string, "
           "fips string, metro_name string, cbsa_code string, cbsa_name string")
    pop = [
        (str(code(i)), f"United States - Town{i}, ZZ Metro Area", f"Town{i}, ZZ Metro Area",
         *[200000 + 25000 * i + 900 * (7 - i) * t + 50 * ((i * t) % 7) for t in YEARS])
        for i in AREAS
    ]
    _write(spark, root, "pop_estimates", pop,
           "gc_target_geo_id2 string, gc_display_label string, gc_display_label2 string, "
           + ", ".join(f"respop7{2010 + t} bigint" for t in YEARS))
    _write(spark, root, "area_picks", [("10010",), (" 10020",), ("99999",), ("10010",)], "line string")
    return root


def test_panel(spark, golden):
    p = panel.metrics_panel(spark, golden).orderBy("metro_code", "year").collect()
    assert len(p) == 96
    assert tuple(p[0]) == (10010, 2010, 110000.0, 110650.0, 225000.0, 23.0)
    assert tuple(p[-1]) == (10120, 2017, 308900.0, 262650.0, 468500.0, 32.0)
    sums = [sum(r[c] for r in p) for c in range(2, 6)]
    assert sums == [17268000.0, 16070400.0, 34962750.0, 2616.0]
    slices = models.panel_slices(spark, golden, StudyConfig(sweep_areas=(10010,))).groupBy("slice").count().collect()
    counts = {r.slice: r["count"] for r in slices}
    assert counts["price_lt_150000"] == 32 and counts["price_lt_200000"] == 60 and counts["area_10010"] == 8


@pytest.mark.parametrize(
    "report, top, best, bottom, worst",
    [
        (reports.housing_report, [10120, 10110, 10100, 10090, 10080], 40.409091, [10010, 10020, 10030, 10040, 10050], -24.181818),
        (reports.employment_report, [10120, 10110, 10100, 10090, 10080], 19.034670, [10010, 10020, 10030, 10040, 10050], -31.631270),
        (reports.population_report, [10010, 10020, 10030, 10040, 10050], 16.8, [10120, 10110, 10100, 10090, 10080], -6.3),
    ],
)
def test_rankings(spark, golden, report, top, best, bottom, worst):
    rows = report(spark, golden).collect()
    by_side = {s: sorted((r for r in rows if r.side == s), key=lambda r: r["rank"]) for s in ("top", "bottom")}
    assert [r.area_code for r in by_side["top"]] == top
    assert [r.area_code for r in by_side["bottom"]] == bottom
    assert by_side["top"][0].total_growth_pct == pytest.approx(best, abs=1e-6)
    assert by_side["bottom"][0].total_growth_pct == pytest.approx(worst, abs=1e-6)
    assert by_side["top"][0].label.endswith(f"({top[0]})")


FITS = [
    ("all", "population", "total_employment", 96, 0.000148862987, 11.4998672, 0.931330421, 1.98550614),
    ("all", "population", "median_hourly_income", 96, 2.90102425, -42.6333797, 0.688853708, 4.22640738),
    ("all", "housing", "total_population", 96, 0.0643608767, -5.4524296, 0.874530305, 1.94539279),
    ("all", "housing", "total_employment", 96, 0.000108527367, -0.179981299, 0.968372645, 0.976718284),
    ("all", "housing", "median_hourly_income", 96, 2.23517838, -42.9211108, 0.799985845, 2.45622557),
    ("price_lt_150000", "housing", "total_population", 32, 0.0465676609, -1.00271959, 0.626884334, 1.08976917),
    ("year_2016", "housing", "total_population", 12, 0.092732543, -14.7717665, 0.998085192, 0.287007765),
    ("area_10010", "housing", "total_population", 8, -0.0521663902, 22.3302294, 0.932358661, 0.22676187),
]


def test_sweep_fits(spark, golden):
    config = StudyConfig(sweep_areas=(10010, 99999))
    fits = {(r.slice, r.label, r.feature): r for r in models.regression_sweep(spark, golden, config).collect()}
    assert len(fits) == 5 * 6
    for s, label, feature, n, b, a, r2, rmse in FITS:
        r = fits[(s, label, feature)]
        assert r.n == n
        for got, want in ((r.coefficient, b), (r.intercept, a), (r.r2, r2), (r.rmse, rmse)):
            assert got == pytest.approx(want, rel=1e-7)
    empty = fits[("area_99999", "housing", "total_population")]
    assert empty.n == 0 and empty.coefficient is None and empty.r2 is None and empty.rmse is None


def test_two_feature_fit_without_split(spark, golden):
    config = StudyConfig(train_percent=100)
    r = models.population_two_feature_fit(spark, golden, config).first()
    assert r.n == 96
    assert r.coef_employment == pytest.approx(0.000128495848, rel=1e-7)
    assert r.coef_pay == pytest.approx(0.578609205, rel=1e-7)
    assert r.intercept == pytest.approx(-0.857774511, rel=1e-7)
    assert r.r2 == pytest.approx(0.93322873, rel=1e-7)
    assert r.rmse == pytest.approx(1.95787003, rel=1e-7)
    it = models.population_fit_iterative(spark, golden, config).first()
    assert it.iterations <= 100
    for got, want in ((it.coef_employment, r.coef_employment), (it.coef_pay, r.coef_pay), (it.intercept, r.intercept)):
        assert got == pytest.approx(want, rel=1e-4)


def test_iterative_fit_meets_the_exact_one(spark, data_root, golden):
    rows = panel.metrics_panel(spark, f"{data_root}/sf0.01")
    exact, got = models.two_feature_fit(rows).first(), models.iterative_fit(rows).first()
    assert 0 < got.iterations <= 100
    for name in ("n", "coef_employment", "coef_pay", "intercept", "r2", "rmse"):
        assert got[name] == pytest.approx(exact[name], rel=1e-6)
    small = panel.metrics_panel(spark, golden)
    flat = small.withColumn("median_hourly_income", F.lit(20).cast(small.schema["median_hourly_income"].dataType))
    fit = models.iterative_fit(flat).first()
    assert fit.coef_pay == 0 and fit.coef_employment > 0
    assert models.iterative_fit(small.limit(0)).first().n == 0


def test_split_is_disjoint_complete_and_stable(spark, golden):
    a = models.holdout_split(spark, golden)
    b = models.split(panel.metrics_panel(spark, golden).repartition(7)).select("metro_code", "year", "is_train")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 96 and a.select("metro_code", "year").distinct().count() == 96
    holdout = models.population_holdout_predictions(spark, golden).count()
    assert holdout == a.where(~F.col("is_train")).count()


def test_selected_reports(spark, golden):
    emp = reports.employment_selected_report(spark, golden).collect()
    assert {r.area_code for r in emp} == {10010, 10020} and len(emp) == 16
    home = reports.housing_selected_report(spark, golden).collect()
    assert {r.area_code for r in home} == {10010, 10020}
    assert len({r.total_growth_pct for r in home if r.area_code == 10010}) == 1


def test_cumulative_matches_total(spark, golden):
    cum = metrics.annual_employment(spark, golden)
    from metroscope.plans.growth import cumulative_employment_growth, total_growth_ranked

    last = {r.area_code: r.cumulative_growth_pct for r in cumulative_employment_growth(spark, golden).where("year = 2017").collect()}
    totals = {r.area_code: r.total_growth_pct for r in total_growth_ranked(spark, golden).where("metric = 'employment'").collect()}
    assert cum.count() == 96
    for k, v in totals.items():
        assert last[k] == pytest.approx(v, rel=1e-12)


def test_whole_study_on_golden_inputs(spark, golden, tmp_path):
    from metroscope.plans import study
    from metroscope.sources.sinks import read_panel_csv

    root = str(tmp_path / "study")
    steps = {r.step: (r.status, r.outputs) for r in study.run_study(spark, golden, root).collect()}
    assert set(steps) == set(study.STEPS) and all(s == "ran" and n > 0 for s, n in steps.values())
    stored_panel = read_panel_csv(spark, f"{root}/panel/panel.csv")
    assert sorted(tuple(r) for r in stored_panel.collect()) == sorted(
        tuple(r) for r in panel.metrics_panel(spark, golden).collect()
    )
    fits = spark.read.parquet(f"{root}/models/fits")
    assert fits.count() == 96
    two = fits.where("slice = 'train_split'").first()
    assert two.feature == "total_employment+median_hourly_income" and len(two.coefficients) == 2
    top = [r.area_code for r in spark.read.parquet(f"{root}/housing/top").collect()]
    assert top == [10120, 10110, 10100, 10090, 10080]
    selected = spark.read.parquet(f"{root}/employment/selected")
    assert {r.area_code for r in selected.collect()} == {10010, 10020}
    assert spark.read.parquet(f"{root}/median_pay/all").count() == 96


def test_supersector_pay(spark, golden):
    got = {(r.supersector_code, r.year): r for r in audits.supersector_pay_by_year(spark, golden).collect()}
    assert len(got) == 4 * len(YEARS)
    for k in range(1, 5):
        before = None
        for t in YEARS:
            pay = sorted(int(15.75 + i / 2 + t / 2 + 3 * k) for i in AREAS)
            median = (pay[5] + pay[6]) // 2
            r = got[10 * k, 2010 + t]
            assert (r.series_count, r.median_pay) == (12, median)
            assert r.yearly_growth_pct == pytest.approx(0.0 if before is None else 100 * (median - before) / before)
            before = median


def test_correlations_between_measures(spark, golden):
    names = ["median_hourly_income", "median_single_home", "total_employment", "total_population"]
    rows = panel.metrics_panel(spark, golden).collect()
    got = panel.cross_metric_correlation_by_year(spark, golden).collect()
    assert len(got) == 6 * len(YEARS)
    for r in got:
        assert r.measure_a < r.measure_b and {r.measure_a, r.measure_b} <= set(names)
        a, b = ([float(p[m]) for p in rows if p.year == r.year] for m in (r.measure_a, r.measure_b))
        assert r.n == len(a) == 12
        assert r["corr"] == pytest.approx(statistics.correlation(a, b))


def test_areas_at_the_ends_of_several_rankings(spark, golden):
    sides = {}
    for metric, report in (("employment", reports.employment_report), ("home_value", reports.housing_report),
                           ("population", reports.population_report)):
        for r in report(spark, golden).collect():
            sides.setdefault(r.area_code, {"top": set(), "bottom": set()})[r.side].add(metric)
    expected = {a: (sorted(s["top"]), sorted(s["bottom"])) for a, s in sides.items() if len(s["top"] | s["bottom"]) > 1}
    got = {r.area_code: (r.top_metrics, r.bottom_metrics) for r in reports.top_bottom_overlap(spark, golden).collect()}
    assert got == expected and got


def test_coverage_counts_missing_years(spark, golden, tmp_path):
    # the first metro lacks one June value, the second all pay of 2012
    lacking = {
        "home_values": ~((F.col("region_name") == str(code(1))) & (F.year("date") == 2013)),
        "sm_observations": ~(F.col("series_id").startswith(f"SMU01{code(2)}") & (F.col("year") == 2012)),
    }
    for table in ("sm_area", "sm_series", "sm_observations", "home_values", "county_crosswalk", "pop_estimates"):
        rows = spark.read.parquet(f"{golden}/{table}.parquet").where(lacking.get(table, F.lit(True)))
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {r.area_code: tuple(r)[1:] for r in panel.metric_coverage_audit(spark, str(tmp_path)).select(
        "area_code", "employment_years", "home_value_years", "population_years", "pay_years", "panel_years").collect()}
    assert got == {code(i): (8, 8, 8, 8, 8) for i in AREAS} | {code(1): (8, 0, 8, 8, 0), code(2): (8, 8, 8, 7, 7)}
