"""Percentage arithmetic used by every growth measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(value: Column, base: Column) -> Column:
    """``(value - base) * 100 / base`` as a double; null when base is 0 or null."""
    v = value.cast("double")
    b = base.cast("double")
    return F.when(b != 0, (v - b) * F.lit(100.0) / b)
