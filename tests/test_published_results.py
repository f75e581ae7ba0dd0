"""Jobs that store what they compute return the same rows as the plain queries and refuse to overwrite."""

import pytest
from pyspark.errors import AnalysisException

from metroscope.plans import metrics, panel, published, reports, study


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_are_stored_and_equal_the_queries(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    cases = [
        (published.employment_report, reports.employment_report, "employment/rejects"),
        (published.housing_selected_report, reports.housing_selected_report, "housing/top"),
        (published.median_hourly_pay, metrics.median_hourly_pay, "median_pay/rejects"),
        (published.metrics_panel, panel.metrics_panel, "population/all_named"),
    ]
    for stored, plain, output in cases:
        root = str(tmp_path / stored.__name__)
        got, want = stored(spark, small, root), plain(spark, small)
        assert got.columns == want.columns and _sorted(got) == _sorted(want)
        assert spark.read.parquet(f"{root}/{output}").columns
    with pytest.raises(AnalysisException):
        published.employment_report(spark, small, str(tmp_path / "employment_report"))


def test_resume_redoes_a_step_whose_output_is_gone(spark, data_root, tmp_path):
    small, root = f"{data_root}/sf0.001", tmp_path / "study"
    study.run_study(spark, small, str(root), stop_after="panel")
    (root / "housing" / "all").rename(root / "moved")
    status = {r.step: r.status for r in study.resume_study(spark, small, str(root)).collect()}
    assert status == {"employment": "skipped", "housing": "ran", "population": "skipped", "median_pay": "skipped",
                      "panel": "ran", "models": "ran"}
