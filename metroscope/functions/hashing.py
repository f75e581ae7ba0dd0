"""Deterministic row hashing for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(seed: int, *keys: Column) -> Column:
    """0-99 bucket from the first 8 hex digits of md5('seed:key1:key2...').

    Depends only on the row's keys, so it is stable across partitionings and
    reruns and can be reproduced in any SQL engine with md5.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (h % F.lit(100)).cast("int")
