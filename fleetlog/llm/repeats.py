"""Removing byte strings that an earlier document already has.

Sorting every suffix of a corpus would move many times its size. A cover of the suffixes is enough: of
each string of ``SPAN`` bytes, the ``SEED``-byte seed with the smallest hash is chosen, so equal strings
choose the same seed at the same place, wherever they stand. Suffixes that start with the same seed form
a bucket. Buckets with a single document are dropped at once; the others get the bytes around each seed
and are sorted one at a time, which shows for every string through the seed whether an earlier document
has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlog.llm.staging import shared_path, staged
from fleetlog.llm.words import prefix_hashes, span_hashes, text_blocks

SPAN, SEED = 50, 18
#: Seeds that a string of SPAN bytes has, and so also the strings that go through a seed.
PLACES = SPAN - SEED + 1
#: Rows that are sorted together; a larger bucket is taken in turns.
SORTED_ROWS = 1 << 17
_LAST = 2**63 - 1


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` values in a row, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _seed_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """48 bits, not 0: seeds that share a hash by chance only share a bucket."""
    return span_hashes(prefix_hashes(data.astype(np.uint64) + np.uint64(1)), starts, starts + SEED) >> np.uint64(16) | np.uint64(1)


def seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the chosen seeds of consecutive texts; of equal smallest ones all are chosen."""
    n = len(data)
    if n < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.arange(n - SEED + 1)
    hashes = _seed_hashes(data, starts)
    smallest = _sliding(hashes, PLACES, np.minimum)  # of the string that starts at each byte
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(smallest)] - np.arange(len(smallest))
    smallest[room < SPAN] = 0  # strings do not cross texts
    around = np.zeros(n - SEED + PLACES, np.uint64)
    around[PLACES - 1:PLACES - 1 + len(smallest)] = smallest
    chosen = np.flatnonzero(_sliding(around, PLACES, np.maximum)[:len(hashes)] == hashes)
    return chosen, hashes[chosen]


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row"].to_numpy()
        for block in text_blocks(batch["text"]):
            place, hashes = seeds(block.data, block.offsets)
            text = np.searchsorted(block.offsets, place, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(keys[block.rows][text]),
                 pa.array((place - block.offsets[text]).astype(np.int32))], names=["seed", "row", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each seed of a text that other texts have, as far as strings through it reach."""
    for batch in batches:
        for row in range(batch.num_rows):
            data = batch["text"][row].as_buffer().to_pybytes()
            places = batch["places"][row].values
            found = pa.array(_seed_hashes(np.frombuffer(data, np.uint8), places.to_numpy()).view(np.int64))
            near = [data[max(0, p - PLACES + 1):p + SPAN] for p in places.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [found, places, pa.array(near, pa.binary()), *(batch[c].take(pa.array(np.full(len(near), row))) for c in (
                    "row", "order_id"))], names=["seed", "place", "near", "row", "order_id"])


def strings_through_seeds(near: list[bytes], place: np.ndarray) -> np.ndarray:
    """Hash of the string that starts 0, 1, ... bytes before each seed; 0 where the text has no room for it."""
    size = np.array([len(x) for x in near])
    first = np.concatenate([[0], np.cumsum(size)])
    prefix = prefix_hashes(np.frombuffer(b"".join(near), np.uint8).astype(np.uint64) + np.uint64(1))
    before = np.minimum(place, PLACES - 1)
    out = np.zeros((len(near), PLACES), np.uint64)
    for back in range(PLACES):
        fits = np.flatnonzero((before >= back) & (before - back + SPAN <= size))
        start = first[fits] + before[fits] - back
        out[fits, back] = span_hashes(prefix, start, start + SPAN) | np.uint64(1)
    return out


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that earlier documents have. Rows come sorted by seed and document.

    The first row with a string is its earliest document. Of a bucket that goes on in the next turn, the
    strings met so far are remembered with their earliest document.
    """
    pending: list[pa.RecordBatch] = []
    rows, last_seed, known = 0, None, None

    def turn() -> pa.RecordBatch:
        nonlocal last_seed, known
        table = pa.Table.from_batches(pending).combine_chunks()
        seed, place, order = (table[c].to_numpy() for c in ("seed", "place", "order_id"))
        strings = strings_through_seeds(table["near"].to_pylist(), place)
        repeated = np.zeros(strings.shape, bool)
        carried = []
        last = seed == seed[-1]
        for back in range(PLACES):
            column, owner = strings[:, back], order
            if known is not None and last_seed == seed[0]:
                column, owner = np.concatenate([known[back][0], column]), np.concatenate([known[back][1], owner])
            _, first, group = np.unique(column, return_index=True, return_inverse=True)
            earliest = owner[first][group][len(column) - len(seed):]
            repeated[:, back] = (earliest < order) & (strings[:, back] != 0)
            new, at = np.unique(strings[last, back], return_index=True)
            carried.append((new, earliest[last][at]))
            if known is not None and last_seed == seed[0] == seed[-1]:
                both = np.concatenate([known[back][0], new]), np.concatenate([known[back][1], carried[-1][1]])
                merged, at = np.unique(both[0], return_index=True)
                carried[-1] = merged, both[1][at]
        last_seed, known = seed[-1], carried
        hit = np.flatnonzero(repeated.any(1))
        start = place[hit] - (PLACES - 1 - repeated[hit, ::-1].argmax(1))
        end = place[hit] - repeated[hit].argmax(1) + SPAN
        return pa.RecordBatch.from_arrays([table["row"].combine_chunks().take(pa.array(hit)), pa.array(start.astype(np.int32)),
                                           pa.array(end.astype(np.int32))], names=["row", "start", "end"])

    for batch in batches:
        if batch.num_rows:
            pending.append(batch)
            rows += batch.num_rows
        if rows >= SORTED_ROWS:
            yield turn()
            pending, rows = [], 0
    if rows:
        yield turn()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated spans."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, copy, spans in zip(batch["text"], batch["copy"].to_pylist(), batch["spans"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int32)
            if copy and len(data) >= SPAN:
                edge[0] = 1
            elif spans.is_valid:
                start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edge, start, 1)
                np.add.at(edge, end, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(t.as_buffer()) for t in batch["text"]], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _shared_places(texts: DataFrame) -> DataFrame:
    """Places of the seeds that other texts have, by row.

    Written on its own, so that Spark can drop the shuffled seeds of the whole corpus before the next step.
    """
    bucket = Window.partitionBy("seed")
    found = texts.select("row", "text").mapInArrow(_find_seeds, "seed long, row long, place int")
    return staged(found.withColumn("low", F.min("row").over(bucket)).withColumn("high", F.max("row").over(bucket))
                  .filter("low < high").groupBy("row").agg(F.collect_list("place").alias("places")), "shared_places")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes of 50-byte strings that a document with a smaller doc_id has.

    Strings are judged on the whole UTF-8 bytes of the input. Returns one row per row of ``docs`` (doc_id,
    text): doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining bytes, which may
    split a character). A null text is empty, a null doc_id comes after all others, and rows with the
    same doc_id are one document to each other: neither removes anything from the other.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    numbered = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    # The texts are joined twice by row; a bucketed table moves them once, and fixes the row numbers.
    table, buckets = f"texts_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (numbered.withColumn("digest", F.unhex(F.md5("text"))).write.bucketBy(buckets, "row")
     .option("path", shared_path(spark, table)).option("compression", "zstd").saveAsTable(table))
    texts = spark.table(table).withColumn("order_id", F.coalesce("doc_id", F.lit(_LAST)))

    # Of equal texts only the first one is searched; those of later documents go as a whole.
    first = texts.groupBy("digest").agg(F.min(F.struct("order_id", "row")).alias("first"))
    rows = staged(texts.select("row", "order_id", "digest").join(first, "digest").select(
        "row", F.col("first.row").alias("first_row"), (F.col("order_id") > F.col("first.order_id")).alias("copy")), "text_rows")
    searched = texts.join(rows.filter("row = first_row").select("row"), "row")

    shared = _shared_places(searched)
    near = texts.join(shared, "row").select("row", "order_id", "text", "places").mapInArrow(
        _surroundings, "seed long, place int, near binary, row long, order_id long")
    spans = near.repartition("seed").sortWithinPartitions("seed", "order_id").mapInArrow(_judge, "row long, start int, end int")
    spans = spans.groupBy(F.col("row").alias("first_row")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    removed = staged(rows.join(spans, "first_row", "left").select("row", "copy", "spans"), "repeated_spans")
    return texts.join(removed, "row").select("doc_id", "text", "copy", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats remove from every document, with a digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
