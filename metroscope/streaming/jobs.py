"""Streaming jobs: observations, annual employment, median pay, June home value."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators import metrics as m
from metroscope.operators.series import annual_rows, employment_series, pay_series
from metroscope.plans.upserts import OBS_CARRY, OBS_SCHEMA, observation_store
from metroscope.session import cut_lineage, fresh_folder
from metroscope.sources import catalog
from metroscope.sources import observations as obs
from metroscope.sources.stored import LowestValueTable, read_latest, write_version
from metroscope.sources.tables import read_table, table_path



def _source(spark: SparkSession, path: str, schema, max_files: int) -> DataFrame:
    """A file stream over a table: a folder of Parquet files, or one local file.

    A file stream watches a folder; a table stored as a single local file is
    streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _quarantine(load: obs.ObservationLoad, root: str, batch_id: int) -> None:
    """Unreadable rows of one batch, written so that a replay overwrites them."""
    load.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")


def stream_observation_dedup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Validated, de-duplicated observation table built from the raw stream.

    ``root`` holds the store, the quarantine and the stream checkpoint; rerun
    with the same root to continue.  ``source_path`` defaults to the
    observation table of ``data_dir``.
    """
    root = root or fresh_folder(spark, "stream-observations")
    store = observation_store(spark, root)
    schema = read_table(spark, data_dir, "sm_observations").schema
    src = source_path or table_path(data_dir, "sm_observations")

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = obs.validate(batch.persist())
        _quarantine(load, root, batch_id)
        store.merge(load.valid, batch.count())
        batch.unpersist()

    _run(_source(spark, src, schema, max_files_per_trigger), f"{root}/_checkpoint", handle)
    return store.read(whole=True).select(*obs.VALID_COLUMNS)


def _series_stream(
    spark: SparkSession,
    data_dir: str,
    root: str,
    source_path: str | None,
    max_files: int,
    wanted: DataFrame,
    annual_only: bool,
    compute: Callable[[DataFrame], DataFrame],
    result: str,
    config: StudyConfig,
) -> DataFrame:
    """Shared loop of the observation-based metrics.

    Each batch is validated (rejects quarantined), restricted to the wanted
    series, study years and periods, merged into a store keyed by
    (series, year, period), and the metric is recomputed for the years the
    batch touched from the stored rows of those years only.  A batch without
    such rows changes nothing; before the first one the result has no rows.
    """
    more = [f for f in wanted.schema.fields if f.name != "series_id"]
    store = LowestValueTable(
        spark, f"{root}/rows", ("series_id", *[f.name for f in more], "year", "period"), OBS_CARRY, "year",
        ", ".join([OBS_SCHEMA, *[f"{f.name} {f.dataType.simpleString()}" for f in more]]),
    )
    out_path = f"{root}/result"
    wanted = cut_lineage(wanted)
    schema = read_table(spark, data_dir, "sm_observations").schema
    src = source_path or table_path(data_dir, "sm_observations")

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = obs.validate(batch.persist())
        in_years = F.col("year").between(config.start_year, config.end_year)
        quarantined = load.quarantine.where(in_years).join(
            wanted.select(F.col("series_id").alias("_sid")), F.trim("series_id") == F.col("_sid"), "left_semi"
        )
        if annual_only:
            quarantined = annual_rows(quarantined)
        _quarantine(obs.ObservationLoad(load.valid, quarantined), root, batch_id)
        rows = load.valid.where(in_years)
        if annual_only:
            rows = annual_rows(rows)
        rows = rows.join(wanted, "series_id")
        touched = [r.year for r in rows.select("year").distinct().collect()]  # study years at most
        if touched:
            store.merge(rows)
            write_version(compute(store.read().where(F.col("year").isin(touched))), out_path, batch_id)
        batch.unpersist()

    _run(_source(spark, src, schema, max_files), f"{root}/_checkpoint", handle)
    return read_latest(spark, out_path, result)


def stream_annual_employment(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int = 1000,
    config: StudyConfig = DEFAULT,
) -> DataFrame:
    """Annual employment kept current as observation rows stream in.

    A late row for an earlier year rewrites that year's result.
    """
    root = root or fresh_folder(spark, "stream-employment")
    series = catalog.series_catalog(read_table(spark, data_dir, "sm_series"))

    def compute(rows: DataFrame) -> DataFrame:
        jobs = (F.col("value") * 1000).cast("long")
        return rows.groupBy("area_code", "year").agg(F.sum(jobs).alias("_t")).select(
            "area_code", "year", F.expr("_t div 12").alias("employment")
        )

    out = _series_stream(spark, data_dir, root, source_path, max_files_per_trigger,
                         employment_series(series, config), False, compute,
                         "area_code int, year int, employment long", config)
    return out.select("area_code", "year", "employment")


def stream_median_pay(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int = 1000,
    config: StudyConfig = DEFAULT,
) -> DataFrame:
    """Median hourly pay per metro and year kept current as annual pay rows stream in."""
    root = root or fresh_folder(spark, "stream-pay")
    series = catalog.series_catalog(read_table(spark, data_dir, "sm_series"))

    def compute(rows: DataFrame) -> DataFrame:
        return m.median_pay(rows).select("area_code", "year", "median_pay")

    out = _series_stream(spark, data_dir, root, source_path, max_files_per_trigger,
                         pay_series(series).select("series_id", "area_code"), True, compute,
                         "area_code int, year int, median_pay long", config)
    return out.select("area_code", "year", "median_pay")


def stream_june_home_value(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int = 1000,
    config: StudyConfig = DEFAULT,
) -> DataFrame:
    """June home values per complete metro, kept current as home value rows stream in.

    The store holds the lowest 30 June value per (metro, year) seen so far -
    at most one row per metro and study year - and the output lists an area
    only once all of its study years have arrived.
    """
    root = root or fresh_folder(spark, "stream-home")
    store = LowestValueTable(spark, f"{root}/june", ("area_code", "year"), ("home_value",), "year",
                             "area_code int, year int, home_value long")
    out_path = f"{root}/result"
    names = cut_lineage(m.metro_names(read_table(spark, data_dir, "county_crosswalk")))
    schema = read_table(spark, data_dir, "home_values").schema
    src = source_path or table_path(data_dir, "home_values")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(m.june_rows(catalog.home_values(batch), names, config))
        write_version(m.complete_years(store.read(), "home_value", config), out_path, batch_id)

    _run(_source(spark, src, schema, max_files_per_trigger), f"{root}/_checkpoint", handle)
    result = read_latest(spark, out_path, "area_code int, year int, home_value long")
    return result.select("area_code", "year", "home_value")
