"""Fill-in-the-middle training texts: a document's middle part moves to its end.

Cuts are drawn from the document's id and fall between tokens (words of A-Z, or single other characters)
or between characters. The texts are cut as UTF-8 bytes. Places in bytes and in code points differ only
behind characters of several bytes, so an index keeps just those: where they begin and how many bytes
more than code points there are by then. A binary search in it turns one kind of place into the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.words import text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are cut, and percentage of those that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Bytes looked at together, which bounds what a very long text takes beside itself and its index.
STRETCH = 1 << 20

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 128)
_BEGINS = (_BYTES & 0xC0) != 0x80  # all other bytes go on with a character
_EXCESS = np.select([_BYTES >= 0xF0, _BYTES >= 0xE0, _BYTES >= 0xC0], [3, 2, 1], 0)


class CharacterIndex:
    """Places in a text's bytes as places in its code points, and back."""

    def __init__(self, data: np.ndarray):
        found = [np.flatnonzero(data[i:i + STRETCH] >= 0xC0) + i for i in range(0, len(data), STRETCH)]
        self.bytes = np.concatenate([np.empty(0, np.int64), *found])
        excess = np.cumsum(_EXCESS[data[self.bytes]])
        #: Bytes in excess of code points before each of these characters, and at the end.
        self.excess = np.concatenate([[0], excess])
        self.size = len(data) - int(self.excess[-1])

    def to_character(self, byte: int) -> int:
        """The number of code points before the one that begins at ``byte``."""
        return byte - int(self.excess[np.searchsorted(self.bytes, byte)])

    def to_byte(self, character: int) -> int:
        """Where the code point begins that has ``character`` others before it."""
        return character + int(self.excess[np.searchsorted(self.bytes - self.excess[:-1], character)])


class TokenPlaces:
    """How many tokens a text has, and where each begins."""

    def __init__(self, data: np.ndarray):
        self.data = data
        counts = [np.count_nonzero(self._begins(start)) for start in range(0, len(data), STRETCH)]
        self.before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.size = int(self.before[-1])

    def _begins(self, start: int) -> np.ndarray:
        """Whether a token begins, for each byte of the stretch from ``start`` on."""
        part = self.data[start:start + STRETCH]
        letter = _LETTER[part]
        goes_on = letter.copy()
        goes_on[1:] &= letter[:-1]
        goes_on[0] &= start > 0 and _LETTER[self.data[start - 1]]
        return _BEGINS[part] & ~goes_on

    def to_byte(self, token: int) -> int:
        """The first byte of a token; of the one after the last, the end of the text."""
        if token == self.size:
            return len(self.data)
        stretch = int(np.searchsorted(self.before, token, "right")) - 1
        return stretch * STRETCH + int(np.flatnonzero(self._begins(stretch * STRETCH))[token - self.before[stretch]])


def _draws(doc_id: Column, seed: str) -> Column:
    """Four numbers below 2**32 that depend on the id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def infilled(docs: DataFrame, seed: str = "1", cut_between: str = "tokens") -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as a training text for filling in the middle.

    Returns doc_id, n (tokens, or characters if ``cut_between`` says so), form, prefix_chars, middle_chars
    (code points) and output. Form ``psm`` has prefix, suffix and middle in this order behind their marks,
    ``spm`` begins with the suffix. Empty texts, texts that hold a mark and a drawn part of the others
    stay ``plain``: the output is the text, and the lengths are null. A null text counts as empty. Rows
    with the same id are cut by the same draws, and so are all rows without one.
    """
    places = {"tokens": TokenPlaces, "characters": CharacterIndex}[cut_between]

    def transform(data: np.ndarray, draws: list[int]) -> tuple:
        text, units = data.tobytes(), places(data)
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= CUT_PERCENT:
            return units.size, "plain", None, None, text
        first, second = (units.to_byte(cut) for cut in sorted(draw % (units.size + 1) for draw in draws[:2]))
        index = units if cut_between == "characters" else CharacterIndex(data)
        characters = index.to_character(first)
        prefix, suffix = PREFIX + text[:first], SUFFIX + text[second:]
        spm = draws[3] % 100 < SUFFIX_FIRST_PERCENT
        output = (suffix + prefix if spm else prefix + suffix) + MIDDLE + text[first:second]
        return units.size, "spm" if spm else "psm", characters, index.to_character(second) - characters, output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
        for batch in batches:
            draws = batch["draws"].to_pylist()
            for block in text_blocks(batch["text"]):
                texts = np.split(block.data, block.offsets[1:-1])
                rows = zip(*map(transform, texts, draws[block.rows]))
                columns = [pa.array(values, kind) for values, kind in zip(rows, types.values())]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][block.rows], *columns], names=["doc_id", *types])

    return docs.select("doc_id", "text", _draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, "
             "output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`infilled` was made from."""
    parts = F.split(output, "<[PSM]>", -1)  # a cut text holds no mark itself
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's training text, and of the text read back from it."""
    texts = infilled(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
