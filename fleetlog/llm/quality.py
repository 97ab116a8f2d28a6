"""Classifying texts as good or poor by a regularised quadratic discriminant.

Each class is a normal distribution over the text's statistics. Its covariance is shrunk towards the
one of all labelled texts and its diagonal, and is kept as a Cholesky factor; a text's score is the
difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.staging import staged
from fleetlog.llm.statistics import NAMES, text_statistics, with_statistics

#: Weight of the pooled covariance, and of its diagonal within it.
SHRINKAGE = 0.1


class Discriminant:
    """Two normal densities; ``scores`` gives the probability of class 1."""

    def __init__(self, moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE):
        """``moments`` maps each class to its number of texts, its sums and its sums of products.

        A class without texts has the other's density, and without any texts all scores are 0.5.
        """
        count = {c: moments[c][0] for c in moments if moments[c][0]}
        self.classes: list[tuple[float, np.ndarray, np.ndarray]] = []
        if len(count) < 2:
            self.constant = float(next(iter(count), 0.5))
            return
        mean = {c: moments[c][1] / n for c, n in count.items()}
        spread = {c: moments[c][2] / n - np.outer(mean[c], mean[c]) for c, n in count.items()}
        pooled = sum(n * spread[c] for c, n in count.items()) / sum(count.values())
        pooled = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(pooled))
        for c in (0, 1):
            factor = np.linalg.cholesky((1 - shrinkage) * spread[c] + shrinkage * pooled)
            offset = np.log(count[c] / sum(count.values())) - np.log(np.diag(factor)).sum()
            self.classes.append((offset, mean[c], np.linalg.inv(factor)))

    def scores(self, stats: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(stats), self.constant)
        density = [offset - 0.5 * (((stats - mean) @ inverse.T) ** 2).sum(1) for offset, mean, inverse in self.classes]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's label is kept for testing; false for a null doc_id, which no label has."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit(stats: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from every row of ``labels`` (doc_id, label 0 or 1, others ignored) that ``stats`` (doc_id, stats) has.

    Only sums leave the executors: one row of them per class.
    """
    x = [F.col("stats")[i] for i in range(len(NAMES))]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(len(x)) for j in range(i + 1)]
    learned = stats.join(labels.filter(F.col("label").isin(0, 1)), "doc_id")
    moments = {}
    for row in learned.groupBy("label").agg(F.count(F.lit(1)), *sums).collect():
        products = np.zeros((len(x), len(x)))
        products[np.tril_indices(len(x))] = row[2 + len(x):]
        moments[row[0]] = (row[1], np.array(row[2:2 + len(x)]), products + np.tril(products, -1).T)
    return Discriminant(moments)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality).

    Labels whose crc32(doc_id) modulo ``folds`` is ``fold`` are never learned from. Returns doc_id,
    held_out, score (0 to 1, higher is better) and predicted (1 if score >= 0.5). Null texts are scored
    as empty ones; repeated labels count as often as they are given, and null ones not at all.
    """
    stats = staged(with_statistics(docs), "text_statistics")
    learned = labels.filter(~held_out(F.col("doc_id"), folds, fold)).select("doc_id", F.col("quality").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit(stats, learned))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["stats"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.scores(values))], names=["doc_id", "score"])

    scored = stats.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """The rows of ``docs`` with a quality score of 0.5 or more, with all their columns; see :func:`score_quality`.

    Each row is judged by its own text where it stands, so that no texts move.
    """
    learned = labels.filter(~held_out(F.col("doc_id"), folds, fold)).select("doc_id", F.col("quality").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit(with_statistics(docs), learned))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.scores(text_statistics(batch["text"])) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
