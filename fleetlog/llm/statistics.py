"""Statistics of whole texts, as numbers that suit a normal distribution."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.words import IS_SPACE, text_blocks, word_hashes

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Classes of bytes whose share of a text is a statistic.
BYTE_CLASSES = {
    "upper": _UPPER,
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"]),
    "mark": ~_LETTER & ~IS_SPACE & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"]),
    "line": _BYTES == 10,
}
NAMES = (*BYTE_CLASSES, "repeated_word", "word_length", "length")


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``NAMES`` per text: square roots of shares, mean word length and length as logarithms."""
    out = np.zeros((len(column), len(NAMES)))
    for block in text_blocks(column):
        size = np.diff(block.offsets)
        hashes, first = word_hashes(block)
        words = np.diff(first)
        repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        repeated = np.diff(np.searchsorted(repeats, first))
        for i, members in enumerate(BYTE_CLASSES.values()):
            places = np.flatnonzero(members[block.data])
            count = np.diff(np.searchsorted(places, block.offsets))
            # Half a byte is added so that short texts, whose shares are coarse, stay near the others.
            out[block.rows, i] = np.sqrt((count + 0.5) / (size + 20.0))
        out[block.rows, -3] = np.sqrt((repeated + 0.1) / (words + 4.0))
        out[block.rows, -2] = np.log((size + 20.0) / (words + 3.0))
        out[block.rows, -1] = np.log(size + 20.0)
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats`` (array of double, in the order of ``NAMES``) of every row of ``docs`` (doc_id, text)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch["text"])
            offsets = np.arange(0, stats.size + 1, len(NAMES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, stats.ravel())],
                                             names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")
