"""Audits against results worked out by hand, on small tables made up for the tests."""

import datetime

import pytest

from metroscope.plans import audits

COUNTY = ("county_region_id long, state_fips int, county_fips int, county_name string, state_name string, "
          "fips string, metro_name string, cbsa_code string, cbsa_name string")
HOME = ("date date, region_name string, zhvi_all_homes long, zhvi_single_family long, zhvi_condo long, zri_all_homes long")


@pytest.fixture()
def tables(spark, scratch):
    named = [("10100", "Alba, QA"), ("10100", "Alba,  QA"), ("10200", "Brun, QA"), ("10200", " Brun, QA "), ("10300", "Cora, QA"), (None, None)]
    counties = [(i, 1, i, f"County {i}", "QA", f"{i:05}", name, code, name) for i, (code, name) in enumerate(named)]
    spark.createDataFrame(counties, COUNTY).write.parquet(f"{scratch}/county_crosswalk.parquet")

    def june(region, years, value=100):
        return [(datetime.date(y, 6, 30), region, value, value, None, value) for y in years]

    home = [
        *june("10100", range(2010, 2018)),
        *june("10200", range(2010, 2017)), *june("10200", [2017], None),  # the last year has no value
        *june(" 10300", range(2010, 2014)), *june("10300", range(2014, 2018)),  # complete over both spellings
        *june("10400", range(2010, 2018)),  # in no county
        *june("United States", range(2010, 2018)),
    ]
    spark.createDataFrame(home, HOME).write.parquet(f"{scratch}/home_values.parquet")
    return scratch


def test_regions_without_a_housing_metric(spark, tables):
    got = {tuple(r) for r in audits.unmatched_housing_regions(spark, tables).collect()}
    assert got == {("10200", "incomplete"), ("10400", "no_name"), ("United States", "not_a_code")}


def test_metros_with_two_names(spark, tables):
    got = [(r.cbsa_code, r.names, r.county_count) for r in audits.crosswalk_name_conflicts(spark, tables).collect()]
    assert got == [("10100", ["Alba,  QA", "Alba, QA"], 2)]


def test_quality_of_each_series(spark, scratch):
    rows = [
        ("A", 2010, "M01", "1", None), ("A ", 2010, "M01", "1 ", None),  # equal once trimmed
        ("A", 2010, "M02", "1", None), ("A", 2010, "M02", "2", None),  # two values for one month
        ("A", 2011, "M01", "-", None), ("B", 2010, "M01", "n/a", None),
    ]
    spark.createDataFrame(rows, "series_id string, year int, period string, value string, footnote_codes string").write.parquet(
        f"{scratch}/sm_observations.parquet")
    got = sorted(tuple(r) for r in audits.observation_quality_audit(spark, scratch).select(
        "series_id", "rows", "keys", "exact_repeats", "conflicting_keys", "missing", "unreadable", "padded_ids").collect())
    assert got == [("A", 5, 3, 1, 1, 1, 0, 1), ("B", 1, 1, 0, 0, 0, 1, 0)]
