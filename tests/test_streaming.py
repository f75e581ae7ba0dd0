"""Streaming jobs end equal to their batch counterparts, whatever the batching,
and a stopped job resumes from its checkpoint without losing or repeating rows."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from metroscope.plans import loads, metrics
from metroscope.streaming import jobs


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _parts(spark, data_dir, table, folder, n, newest_first):
    """Split a table into ``n`` single-file parts; rows inside a part are in
    descending ``newest_first`` order, and later parts repeat no row."""
    raw = spark.read.parquet(f"{data_dir}/{table}.parquet")
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(n))
    files = []
    for b in range(n):
        out = f"{folder}/part-{b}"
        raw.where(bucket == b).orderBy(F.desc(newest_first)).coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/*.parquet")[0])
    return files


def _arrive(files, stream_dir):
    """Make the given part files appear in the folder a stream watches."""
    os.makedirs(stream_dir, exist_ok=True)
    for i, f in enumerate(files):
        target = f"{stream_dir}/batch-{i}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)
    return stream_dir


def test_stream_employment_and_pay_with_restart(spark, small, tmp_path):
    files = _parts(spark, small, "sm_observations", str(tmp_path / "src"), 4, "year")
    watched = str(tmp_path / "watched")
    root = str(tmp_path / "emp")
    jobs.stream_annual_employment(spark, small, root=root, source_path=_arrive(files[:2], watched),
                                  max_files_per_trigger=1)
    out = jobs.stream_annual_employment(spark, small, root=root, source_path=_arrive(files, watched),
                                        max_files_per_trigger=1)
    assert _sorted(out.select("area_code", "year", "employment")) == _sorted(metrics.annual_employment(spark, small))
    pay = jobs.stream_median_pay(spark, small, root=str(tmp_path / "pay"), source_path=watched,
                                 max_files_per_trigger=1)
    assert _sorted(pay) == _sorted(metrics.median_hourly_pay(spark, small))


def test_stream_observation_dedup(spark, small, tmp_path):
    files = _parts(spark, small, "sm_observations", str(tmp_path / "src"), 3, "year")
    watched = _arrive(files, str(tmp_path / "watched"))
    root = str(tmp_path / "obs")
    out = jobs.stream_observation_dedup(spark, small, root=root, source_path=watched, max_files_per_trigger=1)
    assert _sorted(out) == _sorted(loads.load_observations(spark, small))
    quarantined = spark.read.parquet(f"{root}/quarantine").drop("batch")
    assert _sorted(quarantined) == _sorted(loads.observation_quarantine(spark, small))


def test_stream_june_home_value(spark, small, tmp_path):
    files = _parts(spark, small, "home_values", str(tmp_path / "src"), 3, "date")
    watched = _arrive(files, str(tmp_path / "watched"))
    out = jobs.stream_june_home_value(spark, small, root=str(tmp_path / "home"), source_path=watched,
                                      max_files_per_trigger=1)
    assert _sorted(out) == _sorted(metrics.june_home_value(spark, small))


def test_stream_pay_quarantine_matches_batch_rejects(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    files = _parts(spark, data_dir, "sm_observations", str(tmp_path / "src"), 2, "year")
    watched = _arrive(files, str(tmp_path / "watched"))
    root = str(tmp_path / "pay")
    jobs.stream_median_pay(spark, data_dir, root=root, source_path=watched)
    quarantined = spark.read.parquet(f"{root}/quarantine").drop("batch")
    assert _sorted(quarantined) == _sorted(metrics.pay_rejects(spark, data_dir))


def test_streams_begin_with_batches_that_hold_nothing_wanted(spark, small, tmp_path):
    """Deliveries in order of time: early years and January files hold no row that the results need."""
    raw = spark.read.parquet(f"{small}/sm_observations.parquet")
    home = spark.read.parquet(f"{small}/home_values.parquet")
    parts = {
        "obs": [raw.where("year = 2005"), raw.where("year between 2006 and 2013"), raw.where("year > 2013")],
        "home": [home.where("month(date) = 1"), home.where("month(date) <> 1")],
    }
    files = {}
    for name, frames in parts.items():
        for i, frame in enumerate(frames):
            frame.coalesce(1).write.parquet(str(tmp_path / f"{name}-{i}"))
        files[name] = [glob.glob(str(tmp_path / f"{name}-{i}" / "*.parquet"))[0] for i in range(len(frames))]
    cases = [
        (jobs.stream_annual_employment, "obs", metrics.annual_employment),
        (jobs.stream_median_pay, "obs", metrics.median_hourly_pay),
        (jobs.stream_june_home_value, "home", metrics.june_home_value),
    ]
    for job, name, batch in cases:
        root, watched = str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}-in")
        assert job(spark, small, root=root, source_path=_arrive(files[name][:1], watched)).count() == 0
        out = job(spark, small, root=root, source_path=_arrive(files[name], watched), max_files_per_trigger=1)
        assert _sorted(out) == _sorted(batch(spark, small))
