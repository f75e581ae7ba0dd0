"""The whole study under one output root, and resuming it after a stop.

Steps run in order: employment, housing, population, median pay, panel,
models.  Each step first stores its base metric, then derives its reports
from the stored table, so report plans stay short.  The observation table,
by far the largest input, is read once: the employment step stores the rows
of every series the study uses, and the pay step reads that compact table.  When a step has written all of its outputs it
writes a marker table ``_steps/<step>``; a resumed run skips steps whose
marker exists and redoes the others, replacing their partial outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators import metrics as m
from metroscope.operators.growth import sort_by_growth
from metroscope.operators.reshape import collect_series, regroup_by_year
from metroscope.plans import metrics as pm
from metroscope.plans import reports as pr
from metroscope.plans.loads import load_area_selection
from metroscope.plans.models import holdout_predictions, report_fits, two_feature_fit
from metroscope.operators.panel import build_panel
from metroscope.session import fresh_folder
from metroscope.sources import catalog
from metroscope.sources.sinks import exists, read_panel_csv, read_table_at, write_panel_csv, write_table
from metroscope.sources.tables import read_table

STEPS = ("employment", "housing", "population", "median_pay", "panel", "models")


@dataclass
class StudyRun:
    spark: SparkSession
    data_dir: str
    root: str
    config: StudyConfig = DEFAULT
    with_selection: bool = True
    mode: str = "errorifexists"
    written: list[tuple[str, str, str]] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, step: str, name: str, df: DataFrame, **kw) -> str:
        path = write_table(df, self.path(name), mode=self.mode, **kw)
        self.written.append((step, name, path))
        return path

    def read(self, name: str) -> DataFrame:
        return read_table_at(self.spark, self.path(name))


def _ranking_outputs(run: StudyRun, step: str, metric: DataFrame, value: str,
                     names: DataFrame, cumulative: bool) -> None:
    """Top/bottom lists, yearly levels and growth of ranked areas, selected areas."""
    report = pr._ranked(metric, value, names, run.config)
    for side, ascending in (("top", False), ("bottom", True)):
        ordered = sort_by_growth(report.where(F.col("side") == side), ascending)
        run.write(step, f"{step}/{side}", ordered, single_file=True)
    yearly = pr._ranked_yearly(report, metric, value, cumulative)
    run.write(step, f"{step}/ranked_yearly", yearly, order_by=["side", "rank", "year"])
    if cumulative:
        by_year = regroup_by_year(yearly, ("side", "year"), ("label", "yearly_growth_pct", "cumulative_growth_pct"))
        run.write(step, f"{step}/growth_by_year", by_year, order_by=["side", "year"])
    if run.with_selection:
        picks = load_area_selection(run.spark, run.data_dir)
        selected = pr._selected(metric, value, names, picks, "cumulative" if cumulative else "total")
        order = ["area_code", "year"] if cumulative else ["total_growth_pct", "area_code", "year"]
        run.write(step, f"{step}/selected", selected, order_by=order)


def _study_values(run: StudyRun, metric: str):
    """Values and rejects of one metric from the stored relevant rows."""
    rel = run.read("observations/relevant").where(F.col("metric") == metric)
    return m.values_and_rejects(rel, m.STUDY_EXTRA)


def store_employment(run: StudyRun) -> None:
    """Store the study's observation rows, yearly employment and its rejects.

    One pass over the observation table keeps the rows of every series the study
    uses; employment and pay (and their rejects) read this compact table.
    """
    series = catalog.series_catalog(read_table(run.spark, run.data_dir, "sm_series"))
    raw = read_table(run.spark, run.data_dir, "sm_observations")
    run.write("employment", "observations/relevant", m.study_rows(series, raw, run.config))
    sv = _study_values(run, "employment")
    run.write("employment", "employment/rejects", sv.rejects)
    run.write("employment", "employment/all", m.employment_from(sv.values), order_by=["area_code", "year"])


def step_employment(run: StudyRun) -> None:
    """Store employment and the employment reports."""
    store_employment(run)
    emp = run.read("employment/all")
    run.write("employment", "employment/area_series",
              collect_series(emp, ("area_code",), ("year", "employment")), order_by=["area_code"])
    _ranking_outputs(run, "employment", emp, "employment", pr.employment_names(run.spark, run.data_dir), True)


def store_housing(run: StudyRun) -> None:
    """Store the June home values of complete metros."""
    run.write("housing", "housing/all", pm.june_home_value(run.spark, run.data_dir, run.config),
              order_by=["area_code", "year"])


def step_housing(run: StudyRun) -> None:
    """Store June home values and the housing reports."""
    store_housing(run)
    home = run.read("housing/all")
    _ranking_outputs(run, "housing", home, "home_value", pr.housing_names(run.spark, run.data_dir), False)


def store_population(run: StudyRun) -> None:
    """Store metro populations with the metros' names."""
    run.write("population", "population/all_named",
              pm.population_with_names(run.spark, run.data_dir, run.config), order_by=["area_code", "year"])


def step_population(run: StudyRun) -> None:
    """Store metro populations and the population reports."""
    store_population(run)
    pop = run.read("population/all_named")
    _ranking_outputs(run, "population", pop.drop("area_name"), "population", pr.population_names(pop), False)


def step_median_pay(run: StudyRun) -> None:
    """Store median hourly pay and its rejects from the stored observation rows."""
    sv = _study_values(run, "pay")
    run.write("median_pay", "median_pay/rejects", sv.rejects)
    med = m.median_pay(sv.values).select("area_code", "year", "median_pay")
    run.write("median_pay", "median_pay/all", med, order_by=["area_code", "year"])


def step_panel(run: StudyRun) -> None:
    """Join the stored metrics into the panel and write it as one headered CSV."""
    panel = build_panel(
        run.read("housing/all"),
        run.read("employment/all"),
        run.read("population/all_named").drop("area_name"),
        run.read("median_pay/all"),
    )
    path = write_panel_csv(panel, run.path("panel/panel.csv"), mode=run.mode)
    run.written.append(("panel", "panel/panel.csv", path))


def step_models(run: StudyRun) -> None:
    """Read the panel CSV back and store the fits, the two-feature summary and holdout predictions."""
    panel = read_panel_csv(run.spark, run.path("panel/panel.csv"))
    run.write("models", "models/fits", report_fits(panel, run.config), order_by=["label", "feature", "slice"])
    run.write("models", "models/two_feature_fit", two_feature_fit(panel, run.config))
    run.write("models", "models/holdout_predictions", holdout_predictions(panel, run.config),
              order_by=["metro_code", "year"])


STEP_FUNCTIONS: dict[str, Callable[[StudyRun], None]] = {
    "employment": step_employment,
    "housing": step_housing,
    "population": step_population,
    "median_pay": step_median_pay,
    "panel": step_panel,
    "models": step_models,
}


#: Steps whose outputs a step reads.
INPUTS = {"median_pay": ("employment",), "panel": ("employment", "housing", "population", "median_pay"), "models": ("panel",)}


def _complete(run: StudyRun, step: str) -> bool:
    """Whether the step's marker is there and every output that it lists can be read."""
    if not exists(run.spark, run.path(f"_steps/{step}")):
        return False
    outputs = [r.output for r in run.read(f"_steps/{step}").collect()]
    return all(exists(run.spark, run.path(o), "csv" if o.endswith(".csv") else "parquet") for o in outputs)


def _mark_done(run: StudyRun, step: str) -> None:
    outputs = [name for s, name, _ in run.written if s == step]
    marker = run.spark.createDataFrame([(step, o) for o in outputs], "step string, output string")
    write_table(marker, run.path(f"_steps/{step}"), mode="overwrite")


def _manifest(run: StudyRun, ran: list[str], skipped: list[str]) -> DataFrame:
    rows = [(s, "ran" if s in ran else "skipped") for s in STEPS if s in ran or s in skipped]
    status = run.spark.createDataFrame(rows, "step string, status string")
    markers = None
    for s in STEPS:
        if exists(run.spark, run.path(f"_steps/{s}")):
            part = read_table_at(run.spark, run.path(f"_steps/{s}"))
            markers = part if markers is None else markers.unionByName(part)
    if markers is None:
        return status.withColumn("outputs", F.lit(0).cast("long"))
    counts = markers.groupBy("step").agg(F.count(F.lit(1)).alias("outputs"))
    return status.join(counts, "step", "left").select("step", "status", F.coalesce("outputs", F.lit(0)).alias("outputs"))


def run_study(
    spark: SparkSession,
    data_dir: str,
    out_root: str | None = None,
    config: StudyConfig = DEFAULT,
    with_selection: bool = True,
    stop_after: str | None = None,
) -> DataFrame:
    """Run every step under ``out_root`` (default: a new folder under the
    checkpoint folder) and return one row per step with its output count.

    Outputs are written with ``errorifexists``.  ``stop_after`` ends the run
    after the named step, leaving the rest to :func:`resume_study`.
    """
    run = StudyRun(spark, data_dir, out_root or fresh_folder(spark, "study"), config, with_selection)
    ran = []
    for step in STEPS:
        STEP_FUNCTIONS[step](run)
        _mark_done(run, step)
        ran.append(step)
        if step == stop_after:
            break
    return _manifest(run, ran, [])


def resume_study(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    config: StudyConfig = DEFAULT,
    with_selection: bool = True,
) -> DataFrame:
    """Finish a study under ``out_root``: redo the steps whose outputs are missing or incomplete.

    A step is complete when its marker and all outputs that it lists are there.
    Steps that read the outputs of a redone step are redone too.  What a stopped
    step left behind is replaced rather than refused.
    """
    run = StudyRun(spark, data_dir, out_root, config, with_selection, mode="overwrite")
    ran, skipped = [], []
    for step in STEPS:
        if not set(INPUTS.get(step, ())) & set(ran) and _complete(run, step):
            skipped.append(step)
            continue
        STEP_FUNCTIONS[step](run)
        _mark_done(run, step)
        ran.append(step)
    return _manifest(run, ran, skipped)


def outputs_catalog(run: StudyRun) -> DataFrame:
    """One row per Parquet output written by ``run``: step, output name and
    row count, counted by reading the stored output back."""
    parts = [
        run.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("output"), "rows"
        )
        for step, name, _ in run.written
        if not name.endswith(".csv")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_reports(
    spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Write every report of the three growth studies (and median pay) as its own output.

    Refuses to overwrite: every output is written with ``errorifexists``.
    Returns one row per output with the number of rows stored.
    """
    run = StudyRun(spark, data_dir, out_root or fresh_folder(spark, "reports"), config)
    for step in ("employment", "housing", "population", "median_pay"):
        STEP_FUNCTIONS[step](run)
    return outputs_catalog(run)


#: The study's results and the stored outputs that hold them, with a condition where an output holds more.
RESULTS = {
    "annual_employment": ("employment/all",),
    "june_home_value": ("housing/all",),
    "population_metric": ("population/all_named",),
    "median_hourly_pay": ("median_pay/all",),
    "employment_report": ("employment/top", "employment/bottom"),
    "housing_report": ("housing/top", "housing/bottom"),
    "population_report": ("population/top", "population/bottom"),
    "employment_ranked_yearly": ("employment/ranked_yearly",),
    "housing_ranked_yearly": ("housing/ranked_yearly",),
    "population_ranked_yearly": ("population/ranked_yearly",),
    "employment_growth_by_year": ("employment/growth_by_year",),
    "metrics_panel": ("panel/panel.csv",),
    "regression_sweep": ("models/fits",),
    "population_two_feature_fit": ("models/two_feature_fit",),
    "population_holdout_predictions": ("models/holdout_predictions",),
    "employment_rejects": ("employment/rejects",),
    "pay_rejects": ("median_pay/rejects",),
}
PARTS = {"regression_sweep": "slice <> 'train_split'"}


def study_outputs_catalog(
    spark: SparkSession, data_dir: str, out_root: str | None = None, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Run the whole study and list its results with the number of rows stored for each.

    A result that is stored in several outputs is one row; one without rows has 0.
    """
    root = out_root or fresh_folder(spark, "study")
    run_study(spark, data_dir, root, config, with_selection=False)
    counts = None
    for result, outputs in RESULTS.items():
        for output in outputs:
            path = f"{root}/{output}"
            stored = read_panel_csv(spark, path) if output.endswith(".csv") else read_table_at(spark, path)
            part = stored.where(PARTS.get(result, "true")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(result).alias("result"), "n")
            counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("result").agg(F.sum("n").alias("row_count"))
