"""Mixing sources of text to target weights.

Every source gets a share of the corpus's words by its weight, at most ``MAX_EPOCHS`` times its own
size. A source is first repeated whole as often as its target allows; the rest of the target is
filled by weighted sampling without replacement: each document draws a key ``u ** (1 / quality)``
from a hash of its id and those with the largest keys are taken until the word budget is spent. A
document longer than what is left of the budget is passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlog.llm.staging import staged

#: A source's documents are read at most so many times.
MAX_EPOCHS = 3
#: Key ranges that each source's sample is summed in, so that no source is sorted in one task.
SLICES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def quality_weight(text: Column) -> Column:
    """Between 0.5 and 1: a document's chance falls with its share of characters that no prose needs."""
    marks = F.length(text) - F.length(F.regexp_replace(text, r"[!#$%&*|<>{}]+", ""))
    return F.lit(1.0) - F.least(F.lit(0.5), F.coalesce(marks / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target`` words for each (source, source_size); one row per source, so one task orders them.

    Sources in code-point order, null last, take the weights in turn. Where a share exceeds
    ``max_epochs`` times the source, the excess goes to the others by weight. Sorted by the level at
    which each source is full, all sources before the first one that never fills are full.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       (F.col("_rank") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("_most", F.col("source_size") * max_epochs)
    full_first = Window.orderBy(F.col("_most") / F.col("_weight"), "_rank")
    before, everything = full_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))))
    levelled = ranked.withColumn("_level", level).withColumn("_full", F.col("_most") < F.col("_level") * F.col("_weight"))
    rest = F.min(F.when(~F.col("_full"), F.struct(F.col("_most") / F.col("_weight"), "_rank", "_level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("_full"), F.col("_most").cast("double"))
                           .otherwise(F.col("_weight") * rest["_level"]).alias("target"))


def _take_in_key_order(rows: DataFrame) -> DataFrame:
    """Flag as ``_taken`` also the ``_open`` rows of each source that fit in ``_gap`` when summed in key order.

    Sums of key slices place each slice in its source, so only slices are ordered, never a source.
    """
    size = F.when(F.col("_open"), F.col("size")).otherwise(0)
    slices = rows.groupBy("source", "_slice").agg(F.sum(size).alias("_slice_size"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("_source"), F.col("_slice").alias("_s"),
                           F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)).alias("_start"))
    rows = rows.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_s")))
    inside = Window.partitionBy("_source", "_s").orderBy(F.desc("_key"), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    fits = F.col("_open") & (F.col("_start") + F.sum(size).over(inside) <= F.col("_gap"))
    return rows.withColumn("_taken", F.col("_taken") | fits).drop("_source", "_s", "_start", "_open", "_gap")


def _with_gap(rows: DataFrame) -> DataFrame:
    """Add ``_gap``, what the taken rows leave of their source's budget, and ``_typical``, its mean document size."""
    size = F.col("size")
    spent = rows.groupBy(F.col("source").alias("_of")).agg(
        F.coalesce(F.sum(F.when(F.col("_taken"), size)), F.lit(0)).alias("_spent"), F.avg(F.when(size > 0, size)).alias("_typical"))
    rows = rows.join(spent, F.col("source").eqNullSafe(F.col("_of")))
    return rows.withColumn("_gap", F.col("_budget") - F.col("_spent")).drop("_of", "_spent")


def _fill_budgets(rows: DataFrame) -> DataFrame:
    """Take rows in key order, passing over those that no longer fit, until each gap is below a typical document."""
    rows = rows.withColumn("_taken", F.lit(False)).withColumn("_open", F.lit(True)).withColumn("_gap", F.col("_budget"))
    while True:
        rows = _with_gap(staged(_take_in_key_order(rows), "mix"))
        fits = ~F.col("_taken") & F.col("size").between(1, F.col("_gap")) & (F.col("_gap") >= F.col("_typical"))
        if rows.filter(fits).isEmpty():
            return rows
        rows = rows.withColumn("_open", F.coalesce(fits, F.lit(False))).drop("_typical")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS,
                seed: int = 17) -> DataFrame:
    """How often the mix reads each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target (words of the source in the mix),
    copies and taken (``copies * size``). Null texts have size 0; null sources form one source, ordered
    last. Draws depend on doc_id, size and ``seed`` only, so reruns agree and repeated rows are drawn
    together. Documents are taken whole, so a source misses its target by part of one document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       quality_weight(text).alias("_quality"))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = rows.withColumn("_key", F.pow(draw, 1 / F.col("_quality"))).drop("_quality")
    rows = rows.withColumn("_slice", F.floor((1 - F.col("_key")) * SLICES))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn("_epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    targets = targets.withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size"))
    targets = targets.withColumnRenamed("source", "_of")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    rows = _fill_budgets(rows)
    # Of the documents left out, the one that comes nearest to the remaining gap is added.
    gap = F.col("_gap")
    rows = rows.withColumn("_choice", F.when(~F.col("_taken") & (F.abs(gap - F.col("size")) < gap), F.struct(
        F.abs(gap - F.col("size")).alias("miss"), "_key", "doc_id")))
    last = rows.groupBy("source").agg(F.min("_choice").alias("_last")).withColumnRenamed("source", "_of")
    rows = rows.join(last, F.col("source").eqNullSafe(F.col("_of")))
    chosen = F.col("_taken") | F.coalesce(F.col("_choice") == F.col("_last"), F.lit(False))
    copies = F.col("_epochs") + chosen.cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every row of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
