"""Operator-level cases on small tables built here."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from metroscope.config import StudyConfig
from metroscope.functions.text import area_label, code_from_label, strip_metro_suffix
from metroscope.operators import growth as g
from metroscope.operators import metrics as m
from metroscope.operators import ridge
from metroscope.operators.panel import slice_memberships
from metroscope.operators.series import employment_series, pay_series, select_areas
from metroscope.sources import catalog
from metroscope.sources import observations as obs

OBS_SCHEMA = "series_id string, year int, period string, value string, footnote_codes string"
SERIES_SCHEMA = (
    "series_id string, state_code int, area_code int, supersector_code int, industry_code int, "
    "data_type_code int, seasonal string, benchmark_year int, footnote_codes string, begin_year int, "
    "begin_period string, end_year int, end_period string"
)


def series_row(sid, area, supersector, industry, data_type, seasonal):
    return (sid, 1, area, supersector, industry, data_type, seasonal, 2017, None, 2010, "M01", 2017, "M12")


def test_decode_and_dedup(spark):
    raw = spark.createDataFrame(
        [
            ("  E1 ", 2010, "M01", " 16.3", None),
            ("E1", 2010, "M01", "17.0", "R"),
            ("E1", 2010, "M02", "-", None),
            ("E1", 2010, "M03", " (NA)", None),
            ("E1", 2010, "M04", "1.2.3", None),
        ],
        OBS_SCHEMA,
    )
    load = obs.validate(raw)
    assert load.quarantine.count() == 2
    kept = {(r.period): r for r in obs.keep_lowest(load.valid).collect()}
    assert kept["M01"].series_id == "E1"
    assert kept["M01"].value_text == "16.3" and kept["M01"].footnote_codes is None
    assert kept["M02"].missing and float(kept["M02"].value) == 0.0
    jobs = obs.keep_lowest(load.valid).select((F.col("value") * 1000).cast("long").alias("j"))
    assert sorted(r.j for r in jobs.collect()) == [0, 16300]


def test_pay_truncates_to_dollars(spark):
    df = spark.createDataFrame([("23.99",)], "v string").select(
        F.col("v").cast("decimal(18,4)").cast("long").alias("d")
    )
    assert df.first().d == 23


def test_labels(spark):
    df = spark.createDataFrame(
        [("Town1, ZZ Metro Area", 10010), ("A (North), ZZ(10001)", 1), ("none", 2)], "name string, code int"
    )
    out = df.select(
        area_label(strip_metro_suffix("name"), "code").alias("label"), code_from_label("name").alias("parsed")
    ).collect()
    assert out[0].label == "Town1, ZZ(10010)"
    assert out[1].parsed == 10001
    assert out[2].parsed == -1


def test_series_filters(spark):
    rows = [
        series_row("E_ok", 10010, 0, 0, 1, "S"),
        series_row("E_ind", 10010, 0, 10000000, 1, "S"),
        series_row("E_sup", 10010, 10, 0, 1, "S"),
        series_row("E_type", 10010, 0, 0, 3, "S"),
        series_row("E_seas", 10010, 0, 0, 1, "U"),
        series_row("E_area", 0, 0, 0, 1, "S"),
        series_row("E_pr", 41980, 0, 0, 1, "S"),
        series_row("P_ok", 10010, 10, 10000000, 3, "U"),
        series_row("P_ind", 10010, 10, 0, 3, "U"),
        series_row("P_type", 10010, 10, 10000000, 1, "U"),
        series_row("P_seas", 10010, 10, 10000000, 3, "S"),
        series_row("P_area", 0, 10, 10000000, 3, "U"),
    ]
    series = catalog.series_catalog(spark.createDataFrame(rows, SERIES_SCHEMA))
    assert [r.series_id for r in employment_series(series).collect()] == ["E_ok"]
    assert [r.series_id for r in pay_series(series).collect()] == ["P_ok"]


def _emp_fixture(spark, values):
    series = catalog.series_catalog(
        spark.createDataFrame([series_row("E1", 10010, 0, 0, 1, "S")], SERIES_SCHEMA)
    )
    raw = spark.createDataFrame(values, OBS_SCHEMA)
    return m.annual_employment(series, raw).values


def test_annual_average_divides_by_twelve(spark):
    full = [("E1", 2010, f"M{k:02d}", "1.0", None) for k in range(1, 13)]
    half = [("E1", 2011, f"M{k:02d}", "1.0", None) for k in range(1, 7)]
    m13 = [("E1", 2012, f"M{k:02d}", "1.0", None) for k in range(1, 14)]
    outside = [("E1", 2009, "M01", "1.0", None), ("E1", 2018, "M01", "1.0", None)]
    got = {r.year: r.employment for r in _emp_fixture(spark, full + half + m13 + outside).collect()}
    assert got == {2010: 1000, 2011: 500, 2012: 1083}


def test_months_present_average(spark):
    series = catalog.series_catalog(
        spark.createDataFrame([series_row("E1", 10010, 0, 0, 1, "S")], SERIES_SCHEMA)
    )
    rows = [("E1", 2010, f"M{k:02d}", "1.0", None) for k in range(1, 7)] + [("E1", 2010, "M07", "-", None)]
    rows += [("E1", 2010, "M13", "5.0", None)]
    got = m.annual_employment_months_present(series, spark.createDataFrame(rows, OBS_SCHEMA)).collect()
    assert [(r.employment, r.months) for r in got] == [(1000, 6)]


def test_median_rules(spark):
    pay = spark.createDataFrame(
        [(1, 2010, "30"), (1, 2010, "10"), (1, 2010, "20"), (2, 2010, "20"), (2, 2010, "25")],
        "area_code int, year int, v string",
    ).select("area_code", "year", F.col("v").cast("decimal(18,4)").alias("value"))
    got = {r.area_code: r.median_pay for r in m.median_pay(pay).collect()}
    assert got == {1: 20, 2: 22}
    cents = {r.area_code: r.median_pay for r in m.median_pay_cents(pay).collect()}
    assert cents == {1: 20.0, 2: 22.5}
    with_missing = pay.withColumn("missing", F.lit(False)).unionByName(
        spark.createDataFrame([(1, 2010)], "area_code int, year int").select(
            "area_code", "year", F.lit(0).cast("decimal(18,4)").alias("value"), F.lit(True).alias("missing")
        )
    )
    counted = {r.area_code: r.median_pay for r in m.median_pay(with_missing).collect()}
    skipped = {r.area_code: r.median_pay for r in m.median_pay(with_missing, skip_missing=True).collect()}
    assert counted[1] == 15 and skipped[1] == 20


def test_june_snapshot_and_completeness(spark):
    config = StudyConfig(start_year=2010, end_year=2011)
    hv = spark.createDataFrame(
        [
            (datetime.date(2010, 6, 30), "100", 1, 1),
            (datetime.date(2011, 6, 30), "100 ", 2, 2),
            (datetime.date(2011, 6, 30), "100", 3, 3),
            (datetime.date(2010, 5, 31), "100", 9, 9),
            (datetime.date(2010, 6, 15), "100", 0, 0),
            (datetime.date(2010, 6, 30), "200", 1, 1),
            (datetime.date(2010, 6, 30), "300", 1, 1),
            (datetime.date(2011, 6, 30), "300", 1, 1),
            (datetime.date(2010, 6, 30), "United States", 1, 1),
        ],
        "date date, region_name string, zhvi_single_family bigint, zhvi_all_homes bigint",
    ).withColumn("zhvi_condo", F.lit(None).cast("bigint")).withColumn("zri_all_homes", F.lit(None).cast("bigint"))
    cw = spark.createDataFrame(
        [("100", "A, ZZ"), ("200", "B, ZZ"), ("300.0", "C, ZZ"), (None, None)], "cbsa_code string, cbsa_name string"
    )
    got = m.june_home_value(catalog.home_values(hv), cw, config).orderBy("year").collect()
    assert [(r.area_code, r.year, r.home_value) for r in got] == [(100, 2010, 1), (100, 2011, 2)]


def test_population_filters(spark):
    config = StudyConfig(start_year=2010, end_year=2011)
    rows = [
        ("10010", "United States - A, ZZ Metro Area", "A, ZZ Metro Area", 100, 110),
        ("10020", "United States - B, ZZ Micro Area", "B, ZZ Micro Area", 100, 110),
        ("10030", "Puerto Rico - C, XP Metro Area", "C, XP Metro Area", 100, 110),
        ("10040", "United States - D, ZZ Metro Area", "D, ZZ Metro Area", 100, None),
        ("US", "United States", "United States", 100, 110),
    ]
    raw = spark.createDataFrame(
        rows, "gc_target_geo_id2 string, gc_display_label string, gc_display_label2 string, respop72010 bigint, respop72011 bigint"
    )
    got = m.population_metric(raw, config).collect()
    assert sorted((r.area_code, r.year, r.population) for r in got) == [(10010, 2010, 100), (10010, 2011, 110)]
    assert {r.area_name for r in got} == {"A, ZZ"}


def test_selection(spark):
    picks = spark.createDataFrame([(" 10010 ",), ("010010",), ("99999",), ("",), ("list v2",)], "line string")
    keys = catalog.area_selection(picks)
    assert sorted(r.area_code for r in keys.collect()) == [10010, 99999]
    df = spark.createDataFrame([(10010, 1), (10020, 2)], "area_code int, v int")
    assert [r.area_code for r in select_areas(df, keys).collect()] == [10010]


def _series(spark, values):
    return spark.createDataFrame(
        [(1, 2010 + i, v) for i, v in enumerate(values)], "area_code int, year int, value bigint"
    )


def test_growth_measures(spark):
    df = _series(spark, [100, 110, 99])
    yearly = [r.yearly_growth_pct for r in g.yearly_growth(df).orderBy("year").collect()]
    assert yearly[0] == 0.0 and yearly[1] == pytest.approx(10.0) and yearly[2] == pytest.approx(-10.0)
    cum = [r.cumulative_growth_pct for r in g.cumulative_growth(df).orderBy("year").collect()]
    assert cum == [0.0, pytest.approx(10.0), pytest.approx(-1.0)]
    assert g.total_growth(df).first().total_growth_pct == pytest.approx(-1.0)


def test_growth_from_zero_is_null(spark):
    df = _series(spark, [0, 5])
    assert [r.yearly_growth_pct for r in g.yearly_growth(df).orderBy("year").collect()] == [0.0, None]
    assert [r.cumulative_growth_pct for r in g.cumulative_growth(df).orderBy("year").collect()] == [None, None]
    assert g.total_growth(df).first().total_growth_pct is None


def test_gap_uses_previous_available_year(spark):
    df = spark.createDataFrame([(1, 2010, 100), (1, 2013, 150)], "area_code int, year int, value bigint")
    got = [r.yearly_growth_pct for r in g.yearly_growth(df).orderBy("year").collect()]
    assert got == [0.0, pytest.approx(50.0)]


def test_rank_ties_go_to_lower_code(spark):
    totals = spark.createDataFrame(
        [(3, 5.0), (1, 5.0), (2, 1.0), (4, None)], "area_code int, total_growth_pct double"
    )
    sides = g.top_bottom(totals, 2).collect()
    top = [r.area_code for r in sorted((r for r in sides if r.side == "top"), key=lambda r: r.rank)]
    bottom = [r.area_code for r in sorted((r for r in sides if r.side == "bottom"), key=lambda r: r.rank)]
    assert top == [1, 3] and bottom == [2, 1]
    ranked = {r.area_code: (r.rank_top, r.rank_bottom) for r in g.rank_growth(totals.withColumn("m", F.lit("x")), ("m",)).collect()}
    assert ranked[4] == (4, 4)


def test_price_slices_compare_dollars(spark):
    panel = spark.createDataFrame(
        [(1, 2010, 0.0), (2, 2010, 149999.0), (3, 2010, 150000.0)], "metro_code int, year int, median_single_home double"
    )
    config = StudyConfig(price_caps=(150000,), sweep_areas=())
    got = slice_memberships(panel, config).collect()
    by_slice = {}
    for r in got:
        by_slice.setdefault(r.slice, set()).add(r.metro_code)
    assert by_slice["price_lt_150000"] == {1, 2}
    assert by_slice["all"] == {2, 3}


X = [1, 2, 3, 4, 5, 6, 7, 8]
Y = [2, 4, 5, 4, 5, 7, 8, 9]
X2 = [3, 1, 4, 1, 5, 9, 2, 6]


def _fit_one(spark, xs, ys):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    return df.agg(*ridge.moments("x", "y")).select(*ridge.one_feature_fit(0.3)).first()


def test_ridge_one_feature(spark):
    r = _fit_one(spark, X, Y)
    assert r.n == 8
    assert r.coefficient == pytest.approx(0.795290599, rel=1e-8)
    assert r.intercept == pytest.approx(1.921192305, rel=1e-8)
    assert r.r2 == pytest.approx(0.891516468, rel=1e-8)
    assert r.rmse == pytest.approx(0.717841750, rel=1e-8)


def test_ridge_degenerate(spark):
    r = _fit_one(spark, [4] * 8, Y)
    assert (r.coefficient, r.intercept, r.r2) == (0.0, 5.5, 0.0)
    assert r.rmse == pytest.approx(2.179449472, rel=1e-8)
    c = _fit_one(spark, X, [3] * 8)
    assert c.coefficient == 0.0 and c.r2 is None and c.rmse == 0.0 and c.intercept == 3.0
    one = _fit_one(spark, [1], [2])
    assert one.coefficient == 0.0 and one.r2 is None and one.rmse == 0.0


def test_ridge_two_features(spark):
    df = spark.createDataFrame(
        [(float(a), float(b), float(c)) for a, b, c in zip(X, X2, Y)], "x1 double, x2 double, y double"
    )
    r = df.agg(*ridge.two_feature_moments("x1", "x2", "y")).select(*ridge.two_feature_fit(0.3)).first()
    assert r.coef_1 == pytest.approx(0.761027112, rel=1e-8)
    assert r.coef_2 == pytest.approx(0.072762363, rel=1e-7)
    assert r.intercept == pytest.approx(1.793423842, rel=1e-8)
    assert r.r2 == pytest.approx(0.891322414, rel=1e-8)
    assert r.rmse == pytest.approx(0.718483496, rel=1e-8)


def test_ridge_matches_mllib(spark):
    """The closed form equals MLlib's standardised ridge on random data."""
    import random

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rnd = random.Random(7)
    rows = [(rnd.uniform(0, 100), rnd.uniform(-5, 5)) for _ in range(60)]
    rows = [(x1, x2, 3.0 + 0.5 * x1 - 2.0 * x2 + rnd.gauss(0, 4)) for x1, x2 in rows]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double")
    for cols in (["x1"], ["x1", "x2"]):
        model = LinearRegression(regParam=0.3, featuresCol="f", labelCol="y").fit(
            VectorAssembler(inputCols=cols, outputCol="f").transform(df)
        )
        if len(cols) == 1:
            r = df.agg(*ridge.moments("x1", "y")).select(*ridge.one_feature_fit(0.3)).first()
            assert r.coefficient == pytest.approx(model.coefficients[0], rel=1e-9)
        else:
            r = df.agg(*ridge.two_feature_moments("x1", "x2", "y")).select(*ridge.two_feature_fit(0.3)).first()
            assert r.coef_1 == pytest.approx(model.coefficients[0], rel=1e-9)
            assert r.coef_2 == pytest.approx(model.coefficients[1], rel=1e-9)
        assert r.intercept == pytest.approx(model.intercept, rel=1e-9)
        assert r.r2 == pytest.approx(model.summary.r2, rel=1e-9)
        assert r.rmse == pytest.approx(model.summary.rootMeanSquaredError, rel=1e-9)


def test_results_ignore_partitioning(spark):
    rows = [(a, 2010 + t, 1000 + 37 * a + 11 * t * (a % 5)) for a in range(40) for t in range(8)]
    df = spark.createDataFrame(rows, "area_code int, year int, value bigint")
    base = sorted(g.total_growth(df).collect())
    shuffled = sorted(g.total_growth(df.repartition(13, "year").sortWithinPartitions(F.rand(3))).collect())
    assert base == shuffled
    compounding = g.yearly_growth(df).withColumn("f", 1 + F.col("yearly_growth_pct") / 100)
    prod = compounding.groupBy("area_code").agg(F.exp(F.sum(F.log("f"))).alias("p"))
    totals = {r.area_code: r.total_growth_pct for r in g.total_growth(df).collect()}
    for r in prod.collect():
        assert (r.p - 1) * 100 == pytest.approx(totals[r.area_code], rel=1e-9, abs=1e-9)
    assert not math.isnan(sum(totals.values()))


def test_row_filters_and_positional_series(spark):
    from metroscope.operators.reshape import explode_series
    from metroscope.operators.series import annual_rows, exclude_areas, year_range

    df = spark.createDataFrame(
        [(2009, "M13", 41980), (2010, " M13", 10010), (2017, "M01", 10010), (2018, "M13", 10010)],
        "year int, period string, area_code int",
    )
    assert sorted(r.year for r in year_range(df, 2010, 2017).collect()) == [2010, 2017]
    assert sorted(r.year for r in annual_rows(df).collect()) == [2009, 2010, 2018]
    assert {r.area_code for r in exclude_areas(df, [41980]).collect()} == {10010}
    arr = spark.createDataFrame([(1, [5, 6, 7])], "area_code int, v array<int>")
    got = explode_series(arr, ["area_code"], "v", 2010).collect()
    assert [(r.year, r.value) for r in got] == [(2010, 5), (2011, 6), (2012, 7)]


def test_load_counts(spark):
    raw = spark.createDataFrame(
        [
            ("E1", 2010, "M01", "1.0", None),
            ("E1 ", 2010, "M01", "1.0", None),
            ("E1", 2010, "M01", "0.9", "R"),
            ("E1", 2010, "M02", "(NA)", None),
            ("E1", 2010, "M03", "-", None),
        ],
        OBS_SCHEMA,
    )
    counts = {r.measure: r.rows for r in obs.load_counts(raw).collect()}
    assert counts == {"read": 5, "quarantined": 1, "valid": 4, "kept": 2, "merged": 2}
    assert obs.load(raw).count() == counts["kept"]


def _before_shuffle(df, capsys):
    """The part of the plan of ``df`` that runs before rows are dealt out by key."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.rsplit("Exchange ", 1)[1]


def test_load_counts_holds_no_rows_before_they_are_dealt_out(spark, capsys):
    raw = spark.createDataFrame([("E1", 2010, "M01", "1.0", None)] * 3, OBS_SCHEMA)
    assert "Aggregate" not in _before_shuffle(obs.load_counts(raw), capsys)


def test_load_holds_no_rows_before_they_are_dealt_out(spark, capsys):
    raw = spark.createDataFrame([("E1", 2010, "M01", "1.0", None)] * 3, OBS_SCHEMA)
    plan = _before_shuffle(obs.settle(raw), capsys)
    assert "Aggregate" not in plan and "Sort" not in plan


def test_ridge_two_features_degenerate(spark):
    def fit(x1, x2, y):
        df = spark.createDataFrame(
            [(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double"
        )
        return df.agg(*ridge.two_feature_moments("x1", "x2", "y")).select(*ridge.two_feature_fit(0.3)).first()

    const_y = fit(X, X2, [3] * 8)
    assert (const_y.coef_1, const_y.coef_2, const_y.r2, const_y.rmse, const_y.intercept) == (0.0, 0.0, None, 0.0, 3.0)
    const_x1 = fit([4] * 8, X, Y)
    alone = _fit_one(spark, X, Y)
    assert const_x1.coef_1 == 0.0
    assert const_x1.coef_2 == pytest.approx(alone.coefficient, rel=1e-12)
    assert const_x1.r2 == pytest.approx(alone.r2, rel=1e-12)
    empty = spark.createDataFrame([], "x1 double, x2 double, y double")
    e = empty.agg(*ridge.two_feature_moments("x1", "x2", "y")).select(*ridge.two_feature_fit(0.3)).first()
    assert e.n == 0 and e.coef_1 is None and e.r2 is None and e.rmse is None


def test_sorts_by_growth(spark):
    from metroscope.operators.growth import sort_by_growth

    df = spark.createDataFrame(
        [(2, 2011, 5.0), (1, 2010, None), (3, 2010, 5.0), (4, 2012, -1.0)],
        "area_code int, year int, total_growth_pct double",
    )
    assert [r.area_code for r in sort_by_growth(df, ascending=False).collect()] == [2, 3, 4, 1]
    assert [r.area_code for r in sort_by_growth(df, ascending=True).collect()] == [4, 2, 3, 1]
