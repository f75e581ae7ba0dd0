"""Stored tables: upserts, the panel CSV, and the study runner."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from metroscope.operators.panel import PANEL_COLUMNS
from metroscope.plans import loads, panel, published, storage, study, upserts
from metroscope.sources import observations, sinks


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_observations_in_batches_and_again(spark, small, tmp_path):
    root = str(tmp_path / "obs")
    stored = upserts.upsert_observations(spark, small, root=root, batches=3)
    expected = _sorted(loads.load_observations(spark, small))
    assert _sorted(stored) == expected
    raw = spark.read.parquet(f"{small}/sm_observations.parquet")
    upserts.merge_observations(spark, root, raw.where(F.col("year") == 2012), "again")
    assert _sorted(upserts.observation_store(spark, root).read().select(*stored.columns)) == expected
    quarantined = spark.read.parquet(f"{root}/quarantine").where(F.col("batch") != "again").drop("batch")
    assert _sorted(quarantined) == _sorted(loads.observation_quarantine(spark, small))


def test_stored_observations_are_dealt_out_before_they_are_reduced(spark, tmp_path, capsys):
    raw = spark.createDataFrame(
        [("A", 2010, "M01", "2.5", None), ("A ", 2010, "M01", "2.4", "R"), ("B", 2011, "M01", "-", None)],
        "series_id string, year int, period string, value string, footnote_codes string")
    for batch in ("first", "again"):
        upserts.merge_observations(spark, str(tmp_path), raw, batch)
    stored = upserts.observation_store(spark, str(tmp_path)).read(whole=True)
    assert sorted((r.series_id, r.value_text) for r in stored.collect()) == [("A", "2.4"), ("B", "-")]
    capsys.readouterr()
    stored.explain()
    before = capsys.readouterr().out.rsplit("Exchange ", 1)[1]
    assert "Aggregate" not in before and "Sort" not in before


@pytest.mark.parametrize(("rows", "parts"), [(0, 1), (250_000, 1), (250_001, 2), (58_000_000, 200), (1_000_000_000, 500)])
def test_parts_stay_bounded_as_rows_grow(spark, rows, parts):
    df = spark.range(1).selectExpr("id AS series_id", "id AS year", "id AS period")
    assert observations.deal(df, rows).rdd.getNumPartitions() == parts


def test_load_stores_all_outputs_from_one_reading(spark, small, tmp_path, capsys):
    valid = published.load_observations(spark, small, out_root=str(tmp_path / "out"))
    assert _sorted(valid.select("series_id", "year", "period", "value_text")) == _sorted(
        loads.load_observations(spark, small).select("series_id", "year", "period", "value_text"))
    quarantine = spark.read.parquet(str(tmp_path / "out/observations/quarantine"))
    assert _sorted(quarantine.na.fill("")) == _sorted(loads.observation_quarantine(spark, small).na.fill(""))
    counts = spark.read.parquet(str(tmp_path / "out/observations/counts"))
    assert _sorted(counts) == _sorted(loads.observation_load_counts(spark, small))
    capsys.readouterr()
    observations.settle(spark.read.parquet(f"{small}/sm_observations.parquet")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_repeated_unreadable_rows_all_go_to_quarantine(spark):
    # made-up rows: two readable ones of one key, an unreadable one three times, a null value
    rows = [("A ", 2010, "M01", "2.5", None), ("A", 2010, "M01", " - ", "x"), *[("A", 2010, "M01", "n/a", None)] * 3,
            ("B", 2010, "M01", None, None)]
    raw = spark.createDataFrame(rows, "series_id string, year int, period string, value string, footnote_codes string")
    settled = observations.settle(raw)
    assert [(r.series_id, r.value_text, r.missing, r.footnote_codes) for r in observations.settled_valid(settled).collect()] == [
        ("A", "-", True, "x")]
    assert sorted(str(r.value) for r in observations.settled_quarantine(settled).collect()) == ["None", "n/a", "n/a", "n/a"]
    assert {r.measure: r.rows for r in observations.settled_counts(settled).collect()} == {
        "read": 6, "quarantined": 4, "valid": 2, "kept": 1, "merged": 1}
    empty = observations.settle(raw.limit(0))
    assert {r.rows for r in observations.settled_counts(empty).collect()} == {0}


def test_refresh_panel_inserts_updates_deletes(spark, small, tmp_path):
    store = str(tmp_path / "panel")
    current = panel.metrics_panel(spark, small)
    earlier = (
        current.where(F.col("metro_code") % 2 == 0)
        .withColumn("total_population", F.col("total_population") + 1)
        .unionByName(current.where(F.col("year") == 2011).withColumn("year", F.lit(2005)))
    )
    earlier.write.partitionBy("year").parquet(store)
    actions = {r.action: r.rows for r in upserts.refresh_panel(spark, store, current).collect()}
    assert actions["insert"] > 0 and actions["update"] > 0 and actions["delete"] > 0
    after = spark.read.parquet(store).select(*PANEL_COLUMNS)
    assert _sorted(after) == _sorted(current)
    again = {r.action: r.rows for r in upserts.refresh_panel(spark, store, current).collect()}
    assert set(again) == {"keep"}


def test_panel_csv_round_trip_refuses_overwrite(spark, small, tmp_path):
    path = str(tmp_path / "panel.csv")
    back = storage.panel_csv_round_trip(spark, small, out_path=path)
    assert _sorted(back) == _sorted(panel.metrics_panel(spark, small))
    assert back.schema == sinks.PANEL_SCHEMA
    with pytest.raises(AnalysisException):
        storage.panel_csv_round_trip(spark, small, out_path=path)
    lines = [r.value for r in spark.read.text(path).collect()]
    keys = [tuple(int(v) for v in line.split(",")[:2]) for line in lines[1:]]
    assert lines[0].startswith("metro_code,year") and keys == sorted(keys)


def test_store_metrics_reads_back_what_was_computed(spark, small, tmp_path):
    from metroscope.plans import metrics

    back = storage.store_metrics(spark, small, out_root=str(tmp_path / "m"))
    jobs = {
        "employment": (metrics.annual_employment, "employment"),
        "home_value": (metrics.june_home_value, "home_value"),
        "population": (metrics.population_metric, "population"),
        "median_pay": (metrics.median_hourly_pay, "median_pay"),
    }
    computed = None
    for name, (job, col) in jobs.items():
        part = job(spark, small).select(
            F.lit(name).alias("metric"), "area_code", "year", F.col(col).cast("long").alias("value")
        )
        computed = part if computed is None else computed.unionByName(part)
    assert _sorted(back) == _sorted(computed)


def test_study_runs_refuses_rerun_and_resumes(spark, small, tmp_path):
    root = str(tmp_path / "study")
    first = {r.step: r.status for r in study.run_study(spark, small, root, stop_after="housing").collect()}
    assert first == {"employment": "ran", "housing": "ran"}
    with pytest.raises(AnalysisException):
        study.run_study(spark, small, root)
    resumed = {r.step: r.status for r in study.resume_study(spark, small, root).collect()}
    assert resumed["employment"] == "skipped" and resumed["models"] == "ran"
    fits = spark.read.parquet(f"{root}/models/fits")
    assert fits.count() == 96
    top = spark.read.parquet(f"{root}/employment/top").collect()
    growth = [r.total_growth_pct for r in top]
    assert growth == sorted(growth, reverse=True)


def test_views_answer_sql(spark, small):
    from metroscope.plans.views import register_views

    names = register_views(spark, small, prefix="t_")
    assert "t_metrics_panel" in names
    via_sql = spark.sql("SELECT metro_code, year FROM t_metrics_panel WHERE total_employment > 0")
    assert _sorted(via_sql) == _sorted(panel.metrics_panel(spark, small).select("metro_code", "year"))
    fits = spark.sql("SELECT count(*) AS n FROM t_regression_sweep").first().n
    assert fits == 95
