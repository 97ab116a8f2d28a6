"""Tables that are replaced as a whole: each run writes a new folder, and readers take the newest finished one.

Nothing is overwritten in place, so a reader never meets half a table and a stopped run leaves the
current one as it was. A folder counts as finished once it holds ``_SUCCESS``, which is written last.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

from ..session import create_file, list_names, path_exists

FINISHED = "_SUCCESS"


def new_snapshot(root: str, name: str) -> str:
    """A new folder below ``root`` for the table ``name``; later ones sort after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc)
    return os.path.join(root, f"{name}-{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def finish(spark: SparkSession, path: str) -> None:
    """Mark a folder that holds several tables as finished; for a single table Spark does it."""
    create_file(spark, os.path.join(path, FINISHED))


def current_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest finished folder of ``name``, or None."""
    for folder in sorted((n for n in list_names(spark, root) if n.rsplit("-", 2)[0] == name), reverse=True):
        if path_exists(spark, os.path.join(root, folder, FINISHED)):
            return os.path.join(root, folder)
    return None
