"""Where jobs keep intermediate and stored tables.

Stored tables and checkpoints live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster).  The
library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session."""
    sc = _context(spark)
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and sc is not None:
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that store tables"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used where a job reads and then replaces the same stored table, and to keep
    plans of iterative jobs short.  Survives executor loss, unlike local
    checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
