"""Tables that arrive as comma-separated text: exports and sheets whose columns differ from file to file.

A first pass over the text finds each file's header and whether all of it is valid UTF-8. Files are then
read in groups of equal headers, and columns are matched by name.
"""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

log = logging.getLogger(__name__)


class TextFile(NamedTuple):
    """A file, its column names in order, whether a cell goes on over lines, and why it can't be read (or None)."""

    path: str
    header: tuple[str, ...]
    spans_lines: bool
    problem: str | None


def columns_of(schema: str) -> list[tuple[str, str]]:
    """Names and types of a declared schema."""
    return [tuple(field.split(" ", 1)) for field in schema.split(", ")]


def _header(line: str | None) -> tuple[str, ...]:
    """Trimmed column names; of equal names only the first one stays, the others become empty."""
    names = [name.strip() for name in next(csv.reader([(line or "").removeprefix("\ufeff")]), [])]
    return tuple(name if name not in names[:i] else "" for i, name in enumerate(names))


def survey(spark: SparkSession, folder: str) -> list[TextFile]:
    """What the text files below ``folder`` hold, ordered by path. Only one row per file leaves the executors."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(folder)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("place"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # The sets keep this in a hash table with an entry per file; without them Spark would sort all lines by file.
    files = lines.groupBy("path").agg(
        F.min_by(F.when(F.is_valid_utf8("value"), F.col("value")), "place").alias("first"),
        F.collect_set(F.is_valid_utf8("value")).alias("valid"),
        F.collect_set(quotes % 2 == 1).alias("open"))  # an odd number of quotes leaves a cell open
    files = files.select("path", "first", F.array_contains("valid", False).alias("broken"), F.array_contains("open", True).alias("spans_lines"))
    found = []
    for row in files.orderBy("path").collect():
        header = _header(row["first"])
        problem = "not valid UTF-8" if row["broken"] else None if any(header) else "no header"
        found.append(TextFile(unquote(row["path"]), header, row["spans_lines"], problem))
    return found


def readable(files: list[TextFile], columns: set[str]) -> tuple[list[TextFile], list[TextFile]]:
    """Files with at least one of the columns, and the others with the reason, which the log names too."""
    files = [f if f.problem or columns & set(f.header) else f._replace(problem="none of the columns") for f in files]
    skipped = [f for f in files if f.problem]
    for file in skipped:
        log.warning("skipped %s: %s", file.path, file.problem)
    return [f for f in files if not f.problem], skipped


def read_files(spark: SparkSession, files: list[TextFile]) -> DataFrame:
    """Rows of files with the same header, every cell as text and empty ones as null; adds ``_file`` and ``_row``.

    ``_row`` orders the rows of a file. A file is split over tasks unless a cell of some file spans lines.
    """
    names = [name or f"_unnamed_{i}" for i, name in enumerate(files[0].header)]
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
    rows = spark.read.schema(schema).csv(
        [f.path for f in files], header=True, escape='"', multiLine=any(f.spans_lines for f in files), emptyValue="", mode="PERMISSIVE")
    cells = [F.nullif(F.col(f"`{name.replace('`', '``')}`"), F.lit("")).alias(name) for name in names if not name.startswith("_unnamed_")]
    return rows.select(*cells, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"))


def typed(name: str, kind: str) -> Column:
    """A text column as another type; what can't be read as that becomes null."""
    return F.col(name) if kind.upper() == "STRING" else F.trim(name).try_cast(kind)


def read_typed_files(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame, list[TextFile]]:
    """All text files below ``folder`` as one table with the columns of ``schema``, and the files left out.

    Columns are matched by name whatever their order; one that a file lacks is null there, and others are
    passed over. Files that aren't valid UTF-8 or have none of the columns are left out and named in the
    log. Adds ``_file`` and ``_row`` (see :func:`read_files`).
    """
    columns = columns_of(schema)
    files, skipped = readable(survey(spark, folder), {name for name, _ in columns})
    groups = defaultdict(list)
    for file in files:
        groups[file.header, file.spans_lines].append(file)
    table = spark.createDataFrame([], f"{schema}, _file STRING, _row BIGINT")
    for (header, _), files in groups.items():
        rows = read_files(spark, files)
        cells = [(typed(name, kind) if name in header else F.lit(None).cast(kind)).alias(name) for name, kind in columns]
        table = table.unionByName(rows.select(*cells, "_file", "_row"))
    return table, skipped
