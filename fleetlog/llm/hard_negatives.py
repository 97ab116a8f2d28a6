"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are inner products of whole numbers. All vectors are dealt into blocks of bounded size, and every
anchor visits each block. A block keeps a sorted list of its vectors for each dimension. An anchor reads
each list from its high end where its own component is positive, and from the low end where it is
negative, and scores what it meets in full. What it has not met yet scores no higher than the last values
read would together. The search ends when that bound is below the last place of every window in demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.staging import staged

POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least so many percent of the positive, and no more than it.
LOWEST_PERCENT = 80
SCALE = 256
#: Vectors of a block, so that a task's memory has a bound.
BLOCK_VECTORS = 1 << 15
#: Entries read from each list at first; every further step reads twice as many.
FIRST_STEP = 16
_ALL = (-(1 << 62), 1 << 62)


class Demand(NamedTuple):
    """The ``places`` highest scores between ``low`` and ``high`` are asked for."""

    low: int
    high: int
    places: int


class SortedLists:
    """Vectors of whole numbers with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0).astype(np.int32)

    def rounds(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, int | None]]:
        """Numbers of newly met vectors, and a bound on the scores of those not met yet (None if all were)."""
        n = len(self.ids)
        high, low = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(n, bool)
        depth, step = 0, FIRST_STEP
        while depth + step < n:
            before = met.copy()
            depth += step
            met[self.order[n - depth:n - depth + step, high]] = True
            met[self.order[depth - step:depth, low]] = True
            bound = (self.vectors[self.order[n - depth, high], high] @ anchor[high]
                     + self.vectors[self.order[depth - 1, low], low] @ anchor[low])
            yield np.flatnonzero(met & ~before), int(bound)
            step *= 2
        yield np.flatnonzero(~met), None

    def search(self, anchor: np.ndarray, partners: np.ndarray, demands: list[Demand]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each demand the ids and scores of its best ``partners`` (a mask), higher scores and smaller ids first."""
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in demands]
        for met, bound in self.rounds(anchor):
            met = met[partners[met]]
            scores, ids = self.vectors[met] @ anchor, self.ids[met]
            for i, (low, high, places) in enumerate(demands):
                fits = (scores >= low) & (scores <= high)
                if fits.any():
                    found_ids, found = (np.concatenate(x) for x in zip(best[i], (ids[fits], scores[fits])))
                    first = np.lexsort((found_ids, -found))[:places]
                    best[i] = found_ids[first], found[first]
            if bound is None or all(bound < (best[i][1][-1] if len(best[i][1]) == d.places else d.low) for i, d in enumerate(demands)):
                break
        return best


_FOUND = {"row": "long", "anchor_id": "long", "place": "int", "positive_id": "long", "positive_score": "long", "vec_id": "long",
          "score": "long"}


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with the same block, vector length and role."""
    keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "dims", "is_anchor")])
    cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor's best partners in each block. Rows come by block and length, its vectors before the anchors."""
    key, parts, lists = None, [], None
    for batch in batches:
        for run in _runs(batch):
            dims = run["dims"][0].as_py()
            if key != (run["block"][0].as_py(), dims):
                key, parts, lists = (run["block"][0].as_py(), dims), [], None
            vectors = run["vector"].flatten().to_numpy().reshape(run.num_rows, dims)
            if not run["is_anchor"][0].as_py():
                parts.append((run["vec_id"].to_numpy(), run["label"].to_numpy(), vectors))
                continue
            if lists is None:
                if not parts:
                    continue
                lists, parts = SortedLists(*(np.concatenate(x) for x in zip(*parts))), []
            found = []
            for row, anchor_id, label, vector, windows in zip(*(run[c].to_pylist() for c in ("row", "vec_id", "label")), vectors,
                                                              run["windows"].to_pylist()):
                if windows is None:  # positives are still to be found
                    heads = [(row, anchor_id, None, None, None)]
                    partners = (lists.labels == label) & (lists.ids != anchor_id)
                    demands = [Demand(*_ALL, POSITIVES)]
                else:
                    heads = [(row, anchor_id, w["place"], w["positive_id"], w["positive_score"]) for w in windows]
                    partners = lists.labels != label
                    demands = [Demand(-(-LOWEST_PERCENT * w["positive_score"] // 100), w["positive_score"], NEGATIVES) for w in windows]
                for head, (ids, scores) in zip(heads, lists.search(vector, partners, demands)):
                    found += [(*head, *pair) for pair in zip(ids.tolist(), scores.tolist())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if kind == "int" else pa.int64())
                                                  for x, kind in zip(zip(*found), _FOUND.values())], names=list(_FOUND))


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, places: int, *by: str) -> DataFrame:
    """The first ``places`` partners over all blocks, ranked for each value of ``by``."""
    visits = anchors.withColumn("is_anchor", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = rows.withColumn("is_anchor", F.lit(False)).withColumn("block", F.floor(F.col("draw") * blocks).cast("int"))
    columns = ["block", "dims", "is_anchor", "row", "vec_id", "label", "vector", "windows"]
    dealt = rows.select(*columns).unionByName(visits.select(*columns)).repartitionById(blocks, "block")
    found = dealt.sortWithinPartitions("block", "dims", "is_anchor").mapInArrow(
        _search_blocks, ", ".join(map(" ".join, _FOUND.items())))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= places)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to five hard negatives for each of an anchor's five best positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` tells which rows are anchors. Components are
    multiplied by 256 and rounded down, and a score is the inner product with the anchor. Positives have the
    anchor's label, and negatives another one and 80 to 100 % of the positive's score. Equal scores go by
    smaller vec_id. Rows without id, label or vector, or with a component that is null or not finite, take no
    part. Vectors only meet others of the same length. Repeated rows each count, but an anchor isn't paired with
    its own id. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector"), F.size("embedding").alias("dims"),
        F.monotonically_increasing_id().alias("row"), F.rand(0).alias("draw"))
    rows = staged(rows, "whole_vectors")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // BLOCK_VECTORS))
    window = "struct<place: int, positive_id: bigint, positive_score: bigint>"
    rows = rows.withColumn("windows", F.lit(None).cast(f"array<{window}>"))
    anchors = rows.filter("anchor")

    positives = _best(rows, anchors, blocks, POSITIVES, "row")
    windows = positives.groupBy("row").agg(F.collect_list(F.struct(
        F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("windows"))
    searching = staged(anchors.drop("windows").join(windows, "row"), "anchors_with_positives")
    return _best(rows, searching, blocks, NEGATIVES, "row", "place").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
