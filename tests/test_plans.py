"""Checks on the physical plans Spark chooses for the jobs."""

import re

import pytest

from metroscope.config import StudyConfig
from metroscope.plans import audits, growth, loads, metrics, models, panel, reports


def plan_text(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


JOBS = [
    loads.load_observations,
    metrics.annual_employment,
    metrics.median_hourly_pay,
    metrics.june_home_value,
    growth.total_growth_ranked,
    growth.yearly_growth_all,
    reports.employment_report,
    reports.employment_ranked_yearly,
    panel.metrics_panel,
    panel.panel_with_growth,
    models.regression_sweep,
    models.per_area_ridge_fits,
    models.population_holdout_predictions,
    reports.top_bottom_overlap,
    panel.metric_coverage_audit,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_partitioned_windows(spark, small, capsys, job):
    text = plan_text(job(spark, small), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_observation_scan_is_pruned_and_filtered(spark, small, capsys):
    text = plan_text(panel.metrics_panel(spark, small), capsys, "formatted")
    scans = [block for block in text.split("\n(") if "sm_observations" in block and "Scan parquet" in block]
    assert len(scans) == 1, "the panel reads the observation table once"
    assert "GreaterThanOrEqual(year,2010)" in scans[0]
    assert "footnote_codes" not in scans[0].split("ReadSchema:")[1].splitlines()[0]


@pytest.mark.parametrize("job, table", [
    (panel.jobs_population_growth_gap, "sm_observations"),
    (reports.housing_selected_report, "home_values"),
    (reports.population_selected_report, "pop_estimates"),
    (audits.unmatched_housing_regions, "home_values"),
], ids=lambda x: getattr(x, "__name__", x))
def test_main_table_is_read_once(spark, small, capsys, job, table):
    text = plan_text(job(spark, small), capsys, "formatted")
    assert sum("Scan parquet" in block and f"/{table}.parquet" in block for block in text.split("\n(")) == 1


def test_sweep_jobs_do_not_grow_with_fits(spark, small):
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    counts = []
    for i, areas in enumerate([(39900,), tuple(range(10000, 10400, 10))]):
        group = f"sweep-{i}"
        sc.setJobGroup(group, group)
        models.regression_sweep(spark, small, StudyConfig(sweep_areas=areas)).collect()
        counts.append(len(tracker.getJobIdsForGroup(group)))
    sc.setJobGroup("", "")
    assert counts[0] == counts[1]
