"""Keyed merges into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators.panel import PANEL_COLUMNS
from metroscope.plans.panel import metrics_panel
from metroscope.session import cut_lineage, fresh_folder
from metroscope.sources import observations as obs
from metroscope.sources.sinks import exists
from metroscope.sources.stored import LowestValueTable, replace_partitions
from metroscope.sources.tables import read_table

OBS_CARRY = ("value", "value_text", "missing", "footnote_codes")
OBS_SCHEMA = ("series_id string, year int, period string, value decimal(18,4), value_text string, missing boolean, "
              "footnote_codes string")


def observation_store(spark: SparkSession, root: str) -> LowestValueTable:
    """The validated observation table under ``root/observations``, by year."""
    return LowestValueTable(spark, f"{root}/observations", obs.KEY, OBS_CARRY, "year", OBS_SCHEMA)


def merge_observations(spark: SparkSession, root: str, raw_batch: DataFrame, batch_name: str) -> None:
    """Validate one batch of raw observation rows and merge it into the store.

    Unreadable rows go to ``root/quarantine/batch=<batch_name>`` (replaced if
    the same batch is merged again); a stored key is replaced only by a
    lower value, so merging a batch twice leaves the store unchanged.
    """
    load = obs.validate(raw_batch.persist())
    load.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_name}")
    observation_store(spark, root).merge(load.valid, raw_batch.count())
    raw_batch.unpersist()


def _store_deliveries(raw: DataFrame, path: str, batches: int) -> DataFrame:
    """``raw`` stored in ``batches`` parts, numbered by ``delivery``, in one pass.

    Writing by part sorts the rows of a task, so they are dealt out in parts of bounded size first.
    """
    parts = raw.withColumn("delivery", F.pmod(F.xxhash64(*raw.columns), F.lit(batches)).cast("int"))
    obs.deal(parts, raw.count()).write.partitionBy("delivery").parquet(path)
    return raw.sparkSession.read.schema(parts.schema).parquet(path)


def upsert_observations(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the whole observation table into a store in ``batches`` parts.

    A row's part follows from all of its columns, so revisions of a value
    arrive in different parts and the merges settle which one stays, as they
    would for deliveries over time.  One pass over the table writes all parts.
    Returns the stored table.
    """
    root = root or fresh_folder(spark, "observations")
    raw = read_table(spark, data_dir, "sm_observations")
    stored = _store_deliveries(raw, fresh_folder(spark, "deliveries"), batches)
    for b in range(batches):
        merge_observations(spark, root, stored.where(F.col("delivery") == b).drop("delivery"), str(b))
    return observation_store(spark, root).read(whole=True).select(*obs.VALID_COLUMNS)


def refresh_panel(spark: SparkSession, store_path: str, new_panel: DataFrame) -> DataFrame:
    """Make the stored panel (partitioned by year) equal ``new_panel``.

    Rows are inserted, replaced or deleted by (metro_code, year).  Only the
    year partitions that differ are rewritten; running it again finds no
    difference and writes nothing.  Returns one row per action with counts.
    """
    new = cut_lineage(new_panel.select(*PANEL_COLUMNS))
    if not exists(spark, store_path):
        new.write.partitionBy("year").parquet(store_path)
        return new.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("insert").alias("action"), "rows")
    old = spark.read.parquet(store_path).select(*PANEL_COLUMNS)
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in PANEL_COLUMNS])
    joined = new.join(o, (new.metro_code == o.o_metro_code) & (new.year == o.o_year), "full_outer")
    same = F.lit(True)
    for c in PANEL_COLUMNS[2:]:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    action = (
        F.when(F.col("o_metro_code").isNull(), F.lit("insert"))
        .when(F.col("metro_code").isNull(), F.lit("delete"))
        .when(same, F.lit("keep"))
        .otherwise(F.lit("update"))
    )
    diff = cut_lineage(joined.select(F.coalesce("year", "o_year").alias("year"), action.alias("action")))
    changed_years = diff.where(F.col("action") != "keep").select("year").distinct()
    if not changed_years.isEmpty():
        rows = new.join(changed_years, "year", "left_semi")
        replace_partitions(rows, store_path, "year", changed_years)
    return diff.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))


def upsert_panel(
    spark: SparkSession, data_dir: str, store_path: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Refresh the stored panel at ``store_path`` from the current inputs; returns it."""
    refresh_panel(spark, store_path, metrics_panel(spark, data_dir, config))
    return spark.read.parquet(store_path).select(*PANEL_COLUMNS)
