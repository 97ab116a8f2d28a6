"""Service forms read from their text sheets, each with the columns of its own form."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS
from .text_tables import TextFile, columns_of, read_files, readable, survey, typed

PART_COLUMN = re.compile(r"part_(\d+)")


def read_form_sheets(spark: SparkSession, folder: str) -> tuple[DataFrame, list[TextFile]]:
    """The forms whose sheets lie in ``folder``/<form code>/, in the layout of ``service_forms``; and the files skipped.

    Headers are trimmed, and of equal ones the first column counts. Columns that a sheet lacks are null.
    Its columns ``part_1``, ``part_2``, ... become ``part_cells``.
    """
    columns = columns_of(SCHEMAS["service_forms"])
    files, skipped = readable(survey(spark, folder), {"source_row"})
    groups = defaultdict(list)
    for file in files:
        groups[file.path.split("/")[-2], file.header, file.spans_lines].append(file)
    forms = spark.createDataFrame([], SCHEMAS["service_forms"])
    for (code, header, _), sheets in groups.items():
        parts = sorted((name for name in header if PART_COLUMN.fullmatch(name)), key=lambda name: int(PART_COLUMN.fullmatch(name)[1]))
        special = {"form_code": F.lit(code), "part_cells": F.array(*parts).cast("array<string>")}
        cells = [special.get(name, typed(name, kind) if name in header else F.lit(None).cast(kind)).alias(name) for name, kind in columns]
        forms = forms.unionByName(read_files(spark, sheets).select(*cells))
    return forms, skipped
