"""Yearly metro-area economics on Spark.

The package turns raw labour-market, home-value and population tables into
yearly metrics per metro area, derives growth rates and rankings, joins the
metrics into one area-by-year panel, and fits many small ridge regressions
over slices of that panel in one distributed aggregation.

Layout:

* ``sources``   - readers for the raw tables, validation and typed storage.
* ``functions`` - column expressions (decoding, labels, growth arithmetic).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - the named jobs; each takes ``(spark, data_dir)``.
* ``streaming`` - incremental versions of the metric jobs.
"""

from metroscope.config import StudyConfig

__all__ = ["StudyConfig"]
__version__ = "0.1.0"
