"""Scoring toxicity with two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models predict each character from the three before it, which also covers inflected and rarely
seen expressions. A text's score compares its log-likelihood per character under both. Where a model
knows little of a context it backs off to counts that both share: in how many different contexts the
character's last two stand anywhere. As the shared part is equal in both models, a sequence that
neither has seen is judged by how readily each model backs off there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.quality import held_out
from fleetlog.llm.staging import staged
from fleetlog.llm.words import IS_SPACE, LOWER, Block, mix, text_blocks

ORDER, BACKOFF_ORDER = 4, 2
DISCOUNT = 0.75
#: Sequences whose ratios a scoring task holds at once; more are taken in several passes over the texts.
TABLE_SEQUENCES = 1 << 23
#: Distinct sequences that a counting task gathers before it hands them on.
PENDING = 1 << 22
_FOLDED = np.where(IS_SPACE, 32, LOWER).astype(np.uint64)


def sequences(block: Block) -> np.ndarray:
    """For every byte, it and the three before it as one number; before its first byte a text holds spaces."""
    data = _FOLDED[block.data]
    starts, ends = block.offsets[:-1], block.offsets[1:]
    out = data.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(data), 32, np.uint64)
        earlier[back:] = data[:-back]
        for i in range(back):
            earlier[(starts + i)[starts + i < ends]] = 32
        out |= earlier << np.uint64(8 * back)
    return out


class RatioTable:
    """Ratios by key (of 32 bits), found by hash; a key whose place is taken stands in the next free one."""

    EMPTY = np.uint32(0xFFFFFFFF)  # no text in UTF-8 holds these bytes

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        size = 1 << (2 * len(keys)).bit_length()
        self.keys, self.ratios = np.full(size, self.EMPTY), np.full(size, np.nan, np.float32)
        place = self._places(keys)
        while len(keys):
            free = self.keys[place] == self.EMPTY
            self.keys[place[free]] = keys[free]
            placed = self.keys[place] == keys
            self.ratios[place[placed]] = ratios[placed]
            keys, ratios, place = keys[~placed], ratios[~placed], (place[~placed] + 1) % size

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ratio of each key, NaN for those that the table doesn't have."""
        place = self._places(keys)
        stored = self.keys[place]
        out = self.ratios[place]
        other = np.flatnonzero(stored != keys)
        out[other] = np.nan
        other = other[stored[other] != self.EMPTY]
        while len(other):
            place[other] = (place[other] + 1) % len(self.keys)
            stored = self.keys[place[other]]
            same = stored == keys[other]
            out[other[same]] = self.ratios[place[other[same]]]
            other = other[~same & (stored != self.EMPTY)]
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of labelled texts with their counts in ordinary and toxic ones."""
    pending: list[np.ndarray] = []

    def merged() -> pa.RecordBatch:
        rows = np.concatenate(pending, axis=1)
        keys, place = np.unique(rows[0], return_inverse=True)
        pending.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *(
            pa.array(np.bincount(place, n, len(keys)).astype(np.int64)) for n in rows[1:])],
            names=["seq", "ordinary", "toxic"])

    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"]):
            keys, place = np.unique(sequences(block), return_inverse=True)
            toxic = np.bincount(place, np.repeat(labels[block.rows], np.diff(block.offsets)), len(keys))
            pending.append(np.stack([keys, np.bincount(place, minlength=len(keys)) - toxic, toxic]).astype(np.uint64))
            if sum(p.shape[1] for p in pending) > PENDING:
                yield merged()
    if pending:
        yield merged()


def _backoff(count: str, kinds: str) -> Column:
    """The weight a model gives the shared counts in a context: all of it where it never saw the context."""
    return F.when(F.col(count) > 0, DISCOUNT * F.col(kinds) / F.col(count)).otherwise(1.0)


def sequence_ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log ratio (toxic over ordinary) of each sequence that was seen, and of unseen ones in each seen context.

    ``counts`` has seq, ordinary and toxic. Both results have key, ratio and context.
    """
    last = F.col("seq").bitwiseAND((1 << 8 * BACKOFF_ORDER) - 1)
    counts = counts.withColumn("context", F.shiftright("seq", 8)).withColumn("last", last)
    counts = counts.withColumn("last_context", F.shiftright("last", 8))
    contexts = counts.groupBy("context").agg(
        F.sum("ordinary").alias("ordinary_all"), F.sum("toxic").alias("toxic_all"),
        F.sum((F.col("ordinary") > 0).cast("long")).alias("ordinary_kinds"),
        F.sum((F.col("toxic") > 0).cast("long")).alias("toxic_kinds"))
    shared = counts.groupBy("last", "last_context").agg(F.count(F.lit(1)).alias("contexts"))
    shared = shared.join(shared.groupBy("last_context").agg(F.sum("contexts").alias("all_contexts")), "last_context")
    shared = shared.select("last", ((F.col("contexts") + 0.1) / (F.col("all_contexts") + 25.6)).alias("shared"))

    def likelihood(kind: str) -> Column:
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{kind}_all"), F.lit(1))
        return own + _backoff(f"{kind}_all", f"{kind}_kinds") * F.col("shared")

    def table(rows: DataFrame, key: str, ratio: Column) -> DataFrame:
        return rows.select(F.col(key).alias("key"), ratio.cast("float").alias("ratio"), "context")

    seen = table(counts.join(contexts, "context").join(shared, "last"), "seq",
                 F.log(likelihood("toxic") / likelihood("ordinary")))
    unseen = table(contexts, "context", F.log(_backoff("toxic_all", "toxic_kinds") / _backoff("ordinary_all", "ordinary_kinds")))
    return seen, unseen


def _ratio_table(rows: DataFrame, part: int, parts: int) -> RatioTable:
    """Ratios of one part of the contexts."""
    rows = rows.filter(F.pmod(F.xxhash64("context"), F.lit(parts)) == part).select("key", "ratio").toArrow()
    return RatioTable(rows["key"].to_numpy().astype(np.uint32), rows["ratio"].to_numpy())


def _fit_logistic(ratio: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slope and intercept that turn ratios into probabilities, by Newton steps with a slight pull to 0."""
    if not len(ratio):
        return np.array([10.0, 0.0])
    x, beta = np.stack([ratio, np.ones_like(ratio)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, x.T @ (weight * (label - p)) - 1e-4 * beta), -20, 20)
    return beta


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Toxicity of every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic).

    Labels whose crc32(doc_id) modulo ``folds`` is ``fold`` are never learned from; those of the fold
    before it set the threshold, and all others are counted. Returns doc_id, held_out, score (0 to 1)
    and predicted (1 if score >= 0.5). A null text is scored as an empty one. Repeated labels count as
    often as they are given, and null ones not at all.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    tuning = (fold - 1) % folds
    labels = labels.select("doc_id", F.col("toxic").alias("label")).filter(F.col("label").isin(0, 1))
    counted = ~held_out(F.col("doc_id"), folds, fold) & ~held_out(F.col("doc_id"), folds, tuning)
    # Labels grow with the corpus, so they are joined in the way that holds at any size.
    texts = docs.filter(counted).join(labels.filter(counted).hint("merge"), "doc_id").select("text", F.col("label").cast("long"))
    counts = staged(texts.mapInArrow(_count, "seq long, ordinary long, toxic long").groupBy("seq")
                    .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "sequence_counts")
    parts = max(1, -(-counts.count() // TABLE_SEQUENCES))
    ratios = docs.withColumn("ratio", F.lit(0.0))
    for part in range(parts):
        tables = spark.sparkContext.broadcast([_ratio_table(t, part, parts) for t in sequence_ratios(counts)])
        columns = {"doc_id": "long", "text": "string", "ratio": "double"}
        if part == parts - 1:
            del columns["text"]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, unseen = tables.value
            for batch in batches:
                mean = batch["ratio"].to_numpy().copy()
                for block in text_blocks(batch["text"]):
                    keys = sequences(block).astype(np.uint32)
                    ratio = seen.find(keys)
                    new = np.flatnonzero(np.isnan(ratio))
                    ratio[new] = np.nan_to_num(unseen.find(keys[new] >> np.uint32(8)))
                    total = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
                    mean[block.rows] += np.diff(total[block.offsets]) / np.maximum(np.diff(block.offsets), 1)
                batch = batch.set_column(batch.schema.get_field_index("ratio"), "ratio", pa.array(mean))
                yield batch.select(list(columns))

        ratios = staged(ratios.mapInArrow(add, ", ".join(map(" ".join, columns.items()))), "toxicity_ratios")
    step = 1e-3
    known = (ratios.join(labels.filter(held_out(F.col("doc_id"), folds, tuning)), "doc_id")
             .groupBy(F.round(F.col("ratio") / step).alias("place"), "label").count().toPandas())
    slope, intercept = _fit_logistic(known["place"].to_numpy(float) * step, known["label"].to_numpy(float),
                                     known["count"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.col("ratio") * float(slope) + float(intercept))))
    return (ratios.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
