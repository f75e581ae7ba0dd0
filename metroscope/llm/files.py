"""Binary files in shared storage, read and written inside Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``) and the path in it."""
    path = re.sub(r"^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
