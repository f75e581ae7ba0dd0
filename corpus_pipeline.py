"""From raw documents to token ids: filter, de-duplicate, decontaminate, mix, encode.

Every stage gets the documents that the one before it kept, as a stored table,
so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroscope.llm import jobs
from metroscope.session import fresh_folder

STAGES = [
    ("quality rules", jobs.keep_good),
    ("near duplicates", jobs.keep_one_of_copies),
    ("benchmark decontamination", jobs.drop_benchmark_overlap),
    ("source mix", jobs.mix),
    ("token ids", jobs.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir`` and returns the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = fresh_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
