"""The area-by-year panel and its model views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig

MEASURES = ("median_single_home", "total_employment", "total_population", "median_hourly_income")
PANEL_COLUMNS = ("metro_code", "year", *MEASURES)


def panel_from(parts: list[tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """Inner join on (area_code, year) of yearly metric tables.

    ``parts`` pairs each table with a mapping from its value columns to panel
    measure names; a table may carry several measures.  Written as a stack of
    (area, year, measure, value) rows and one grouped aggregation instead of
    a chain of joins: a single shuffle keyed by (area, year), combined
    map-side, keeps only the pairs that have every measure.  Each input has
    one row per (area, year); null values count as absent.
    """
    long = None
    for df, mapping in parts:
        stacked = F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("v"))
                for col, name in mapping.items()
            ])
        ).alias("_m")
        part = df.select("area_code", "year", stacked).select("area_code", "year", "_m.measure", "_m.v")
        long = part if long is None else long.unionByName(part)
    names = [name for _, mapping in parts for name in mapping.values()]
    wide = long.where(F.col("v").isNotNull()).groupBy("area_code", "year").agg(
        *[F.max(F.when(F.col("measure") == name, F.col("v"))).alias(name) for name in names]
    )
    complete = wide.where(" AND ".join(f"{name} IS NOT NULL" for name in names))
    return complete.select(
        F.col("area_code").cast("int").alias("metro_code"),
        F.col("year").cast("int").alias("year"),
        *MEASURES,
    )


def build_panel(
    home_value: DataFrame, employment: DataFrame, population: DataFrame, pay: DataFrame
) -> DataFrame:
    """The panel from the four metric tables (see :func:`panel_from`)."""
    return panel_from([
        (home_value, {"home_value": "median_single_home"}),
        (employment, {"employment": "total_employment"}),
        (population, {"population": "total_population"}),
        (pay, {"median_pay": "median_hourly_income"}),
    ])


def rescale(panel: DataFrame) -> DataFrame:
    """Panel rows in model units, once per label (other columns are kept).

    As a label, home value and population are in tens of thousands; as a
    feature, in thousands.  Jobs and pay are unchanged.
    """
    home, pop = F.col("median_single_home"), F.col("total_population")
    views = F.explode(
        F.array(
            F.struct(F.lit("housing").alias("label"), (home / 10000).alias("h"), (pop / 1000).alias("p")),
            F.struct(F.lit("population").alias("label"), (home / 1000).alias("h"), (pop / 10000).alias("p")),
        )
    ).alias("_v")
    replaced = {"median_single_home": F.col("_v.h"), "total_population": F.col("_v.p")}
    rest = [replaced.get(c, F.col(c)).alias(c) for c in panel.columns]
    return panel.select("*", views).select(F.col("_v.label").alias("label"), *rest)


def slice_names(config: StudyConfig = DEFAULT) -> list[str]:
    """Names of the sweep slices in order: all rows, price caps, one year, one per listed area."""
    return (
        ["all"]
        + [f"price_lt_{cap}" for cap in config.price_caps]
        + [f"year_{config.sweep_year}"]
        + [f"area_{a}" for a in config.sweep_areas]
    )


def slice_memberships(panel: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Adds ``slice``: one output row per (panel row, slice that keeps it).

    Membership is computed per row with plain expressions and exploded, so
    every slice is decided in one narrow pass; no join against a slice table
    (which would be a nested loop) is needed.  Price caps compare dollars.
    """
    price = F.col("median_single_home")
    positive = price > 0
    tags = [F.when(positive, F.lit("all"))]
    tags += [F.when(price < cap, F.lit(f"price_lt_{cap}")) for cap in config.price_caps]
    tags.append(F.when(positive & (F.col("year") == config.sweep_year), F.lit(f"year_{config.sweep_year}")))
    area_tag = F.when(
        positive & F.col("metro_code").isin(list(config.sweep_areas)),
        F.concat(F.lit("area_"), F.col("metro_code").cast("string")),
    )
    tags.append(area_tag)
    return panel.select("*", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("slice"))


def panel_growth(panel: DataFrame) -> DataFrame:
    """Adds the yearly growth of each measure within its metro."""
    from metroscope.operators.growth import yearly_growth

    out = panel
    names = {
        "median_single_home": "home_growth_pct",
        "total_employment": "employment_growth_pct",
        "total_population": "population_growth_pct",
        "median_hourly_income": "pay_growth_pct",
    }
    for measure, col in names.items():
        out = yearly_growth(out, keys=("metro_code",), value=measure, out=col)
    return out
