"""Monthly trends, links between measures and the forecast, on small series made up for the tests."""

import datetime
import itertools
import math

import numpy as np
import pytest

from metroscope.operators import industries, links, monthly
from metroscope.plans import links as link_plans
from metroscope.plans import study, trends


def _month(n):
    return datetime.date(2005 + n // 12, n % 12 + 1, 1)


def _series(spark, *series):
    rows = [("m", area, _month(n), v) for area, values in enumerate(series) for n, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "measure string, area_code int, month date, value long")


def test_recoveries_with_ties_no_recovery_and_a_zero_peak(spark):
    values = _series(spark, [5, 9, 9, 4, 3, 3, 9, 1], [7, 6], [0, 0], [3] + [None] * 60 + [2, 2], [None] * 50 + [4])
    got = {r.area_code: tuple(r)[2:] for r in monthly.recoveries(values, last_peak=_month(2)).collect()}
    assert got == {
        0: (_month(2), 9, _month(4), 3, (9 - 3) * 100 / 9, _month(6), 4),
        1: (_month(0), 7, _month(1), 6, 100 / 7, None, None),
        2: (_month(1), 0, None, None, None, None, None),
        3: (_month(0), 3, _month(61), 2, 100 / 3, None, None),
    }


def test_missing_months_lie_on_the_line_between_their_neighbours(spark):
    values = _series(spark, [100000, None, None, 130000, 7]).drop("measure")
    got = [(r.month, r.value, r.is_filled) for r in monthly.fill_months(values).orderBy("month").collect()]
    assert got == [(_month(0), 100000, False), (_month(1), 110000, True), (_month(2), 120000, True), (_month(3), 130000, False), (_month(4), 7, False)]


def test_a_known_seasonal_pattern_disappears(spark):
    pattern = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.1, 1.0, 1.0, 1.1, 0.9]
    rows = [("a", _month(n), round(1_000_000 * pattern[n % 12])) for n in range(48)] + [("b", _month(n), 5) for n in range(17)]
    got = monthly.seasonally_adjusted(spark.createDataFrame(rows, "series_id string, month date, jobs long")).collect()
    assert all(r.adjusted == pytest.approx(1_000_000) for r in got if r.series_id == "a")
    assert [r.adjusted for r in got if r.series_id == "b"] == [None] * 17


def test_trend_breaks_equal_trying_every_break(spark):
    pick = np.random.default_rng(5)
    bent = [1000 * 1.01 ** min(n, 50) * 0.98 ** max(n - 50, 0) * (1 + 0.01 * pick.standard_normal()) for n in range(90)]
    got = {r.area_code: r for r in monthly.trend_breaks(_series(spark, [int(v) for v in bent], range(1, 48), [6] * 60)).collect()}
    x, y = np.arange(90), np.log([int(v) for v in bent])

    def error(part):
        return float(((np.polyval(np.polyfit(x[part], y[part], 1), x[part]) - y[part]) ** 2).sum())

    best = min(range(24, 67), key=lambda b: error(slice(0, b)) + error(slice(b, 90)))
    assert got[0].break_month == _month(best) and got[0].months == 90
    assert got[0].growth_before_pct == pytest.approx((math.exp(12 * np.polyfit(x[:best], y[:best], 1)[0]) - 1) * 100)
    assert got[0].error_cut_pct == pytest.approx(100 - 100 * (error(slice(0, best)) + error(slice(best, 90))) / error(slice(0, 90)))
    assert got[1].months == 47 and got[1].break_month is None and got[2].error_cut_pct is None


def test_picks_span_the_metros_within_twice_the_best(spark):
    pick = np.random.default_rng(2)
    points = pick.integers(0, 50, (12, 2)).astype(float)
    metros = spark.createDataFrame([(i, float(a), float(b), 3.0) for i, (a, b) in enumerate(points)], "area_code int, " + ", ".join(f"{f} double" for f in trends.FACTORS))
    got = trends.spread_picks(metros, 3).collect()
    scaled = points / points.std(axis=0)
    far = np.sqrt(((scaled[:, None] - scaled[None]) ** 2).sum(axis=2))
    best = min(far[:, list(chosen)].min(axis=1).max() for chosen in itertools.combinations(range(12), 3))
    picks = {r.pick_code for r in got}
    assert len(picks) == 3 and {r.pick_code for r in got if r.area_code in picks and r.distance == 0} == picks
    assert max(r.distance for r in got) <= 2 * best
    assert all(r.distance == pytest.approx(far[r.area_code, list(picks)].min()) for r in got)
    assert {(r.area_code, r.pick_code) for r in trends.spread_picks(metros.limit(2)).collect()} == {(0, 0), (1, 1)}
    assert trends.spread_picks(metros.limit(0)).count() == 0


def _panel(spark, metros=40, years=range(2010, 2018), gap=None):
    pick = np.random.default_rng(9)
    rows = []
    for metro in range(metros):
        values = np.array([200_000.0, 90_000.0, 400_000.0, 25.0])
        for year in years:
            values = values * (1 + pick.normal(0.02, 0.05, 4))
            if year != gap:
                rows.append((metro, year, *map(float, values)))
    return spark.createDataFrame(rows, "metro_code int, year int, median_single_home double, total_employment double, total_population double, median_hourly_income double")


def test_lead_lag_counts_calendar_years_and_is_symmetric_at_lag_0(spark):
    got = {(r.leader, r.follower, r.lag_years): (r.n, r.corr) for r in links.lead_lag(links.calendar_growth(_panel(spark, gap=2013))).collect()}
    assert len(got) == 48
    # Growth in 2011, 2012, 2015, 2016 and 2017: three years apart are 2012 and 2015.
    assert got["employment", "population", 0][0] == 5 * 40 and got["employment", "population", 3][0] == 40
    for a, b, lag in got:
        if lag == 0:
            assert got[a, b, 0] == (got[b, a, 0][0], pytest.approx(got[b, a, 0][1]))
    assert all(n == 0 and corr is None for _, _, _, n, corr in links.lead_lag(links.calendar_growth(_panel(spark).limit(0))).collect())


def test_growth_factors_equal_a_fit_of_the_rows_and_ignore_nationwide_swings(spark):
    growth = links.calendar_growth(_panel(spark))
    got = {(r.target, r.factor): r for r in links.growth_factors(growth).collect()}
    frame = growth.toPandas().dropna()
    names = list(links.NAMES)
    centred = frame[names] - frame.groupby("year")[names].transform("mean")
    y = centred["population"].to_numpy()
    x = centred[["employment", "home_value", "median_pay"]].to_numpy()
    # The ridge objective on standardised columns, as an ordinary fit with penalty rows added.
    sx, sy, n = x.std(axis=0), y.std(), len(y)
    extra = np.sqrt(n * 0.3 / sy) * np.eye(3)
    b = np.linalg.lstsq(np.vstack([x / sx, extra]), np.r_[y / sy, 0, 0, 0], rcond=None)[0] * sy / sx
    assert len(got) == 6 and got["population", "employment"].n == n
    assert [got["population", f].effect for f in ("employment", "home_value", "median_pay")] == pytest.approx(b.tolist())
    assert got["population", "employment"].r2 == pytest.approx(1 - ((y - x @ b) ** 2).mean() / y.var())
    swung = growth.withColumn("employment", growth.employment + growth.year)
    assert {(r.target, r.factor): pytest.approx(r.effect) for r in links.growth_factors(swung).collect()} == {k: r.effect for k, r in got.items()}
    assert [r.effect for r in links.growth_factors(growth.limit(0)).collect()] == [None] * 6


def test_parts_count_under_the_narrowest_total_there_is(spark):
    jobs = {0: 100, 15000000: 12, 10000000: 5, 20000000: 7, 20236000: 3, 20236100: 2, 31000000: 9, 40000000: 50, 42000000: 20, 43000000: 31}
    frame = spark.createDataFrame([(1, 2015, code, n) for code, n in jobs.items()], "area_code int, year int, industry_code int, jobs long")
    got = {r.industry_code: (r.jobs, r.parts, r.parts_jobs, r.gap_pct) for r in industries.totals_against_parts(frame).collect()}
    assert got == {0: (100, 3, 71, 29.0), 15000000: (12, 2, 12, 0.0), 20000000: (7, 1, 3, pytest.approx(400 / 7)), 20236000: (3, 1, 2, pytest.approx(100 / 3)),
                   40000000: (50, 2, 51, -2.0)}


def test_forecasts_of_a_metro_do_not_depend_on_its_own_outcomes(spark):
    """Turning round what happens to the metros of one fold must not change their forecasts."""
    panel = _panel(spark, 24, range(2010, 2014))
    rows, _ = link_plans.forecast_rows(panel, "home_value")
    fold = {r.metro_code for r in rows.where("fold = 1").collect()}
    last = panel.year == 2013
    changed = panel.withColumn("median_single_home", link_plans.F.when(last & panel.metro_code.isin(fold), 1.0).otherwise(panel.median_single_home))
    before, after = ({(r.metro_code, r.year): r for r in link_plans.forecast(p)[0].where("target = 'home_value'").collect()} for p in (panel, changed))
    mine = [k for k in before if k[0] in fold and k[1] == 2012]
    assert mine and any(before[k].rose != after[k].rose for k in mine)
    assert all(before[k].prob_rise == pytest.approx(after[k].prob_rise) for k in mine)
    assert all(r.predicted_rise == (r.prob_rise >= 0.5) for r in before.values())


def test_a_forecast_without_both_outcomes_still_has_a_chance(spark):
    rising = spark.createDataFrame([(m, y, *[float(y)] * 4) for m in range(9) for y in (2010, 2011)], _panel(spark, 1).schema)
    found, weights = link_plans.forecast(rising)
    assert all(0.5 < r.prob_rise <= 1 and r.rose for r in found.collect()) and found.count() == 18
    assert weights.where("weight <> 0").count() == 0
    alone = link_plans.forecast(rising.where("metro_code = 0"))[0]
    assert [r.prob_rise for r in alone.collect()] == [0.5, 0.5]


def test_catalog_lists_every_result_with_its_rows(spark, data_root):
    got = {r.result: r.row_count for r in study.study_outputs_catalog(spark, f"{data_root}/sf0.001").collect()}
    assert set(got) == set(study.RESULTS) and len(got) == 17
    assert got["regression_sweep"] == 95 and got["population_two_feature_fit"] == 1
    assert got["metrics_panel"] == link_plans.metrics_panel(spark, f"{data_root}/sf0.001").count()
