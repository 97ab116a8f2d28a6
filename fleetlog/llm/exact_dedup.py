"""Exact duplicate texts found by sorting the corpus by content.

A small ordered sample supplies splitters, every row goes to the range between two of them, each
range is sorted, and a row is compared in full with the one before it. Splitters hold the document
id as well, so a text that fills a third of the corpus spreads over as many ranges as its rows
need. Only the first and last row of each range are then compared across ranges.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlog.llm.staging import staged

#: Sampled rows for each range; more of them make the ranges more even.
SAMPLE_PER_RANGE = 20


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; a null becomes an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _splitters(keys: DataFrame, ranges: int) -> list:
    """``ranges - 1`` cut points at even steps of a sample drawn by hash, so reruns draw the same rows."""
    drawn = F.pmod(F.xxhash64("key"), F.lit(max(1, keys.count()))) < SAMPLE_PER_RANGE * ranges
    sample = sorted(r.key for r in keys.filter(drawn).collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def _range_of(key: Column, splitters: list, key_type: str) -> Column:
    """How many splitters are at or below ``key``: first among every n-th one, then inside that stretch."""
    if not splitters:
        return F.lit(0)
    step = max(1, int(len(splitters) ** 0.5))

    def array(points: list) -> Column:
        return F.array(*(F.struct(*(F.lit(v) for v in p)) for p in points)).cast(f"array<{key_type}>")

    def below(points: Column) -> Column:
        return F.size(F.filter(points, lambda s: s <= key))

    coarse = below(array(splitters[step - 1::step]))
    return coarse * step + below(F.slice(array(splitters), coarse * step + 1, F.lit(step)))


def duplicate_groups(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) the row that stays of those with an equal text.

    Texts are equal when they are identical after lower-casing A-Z. The largest doc_id stays; of
    several rows with that same id and text one stays. Null texts count as empty, and a null doc_id
    as smaller than any other. Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256 (of the lower-cased text).
    """
    spark: SparkSession = docs.sparkSession
    ranges = ranges or 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folded = docs.select("doc_id", fold_ascii_case(F.col("text")).alias("body"))
    order_id = F.when(F.col("doc_id").isNull(), F.lit(2**63 - 1)).otherwise(-F.col("doc_id"))
    rows = folded.select("doc_id", "body", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
    rows = rows.withColumn("key", F.struct(F.substring("body", 1, 24).alias("head"), "text_sha256",
                                           order_id.alias("order_id")))
    splitters = _splitters(rows.select("key"), ranges)
    rows = rows.withColumn("range", _range_of(F.col("key"), splitters, rows.schema["key"].dataType.simpleString()))

    by_content = Window.partitionBy("range").orderBy("key.head", "text_sha256", "body", "key.order_id")
    before, after = F.lag("body").over(by_content), F.lead("doc_id_known").over(by_content)
    compared = (rows.withColumn("doc_id_known", F.lit(True))
                .select("range", "doc_id", "text_sha256", "body", F.row_number().over(by_content).alias("place"),
                        (before.isNull() | (before != F.col("body"))).alias("starts"), after.isNull().alias("last")))
    edge = F.when((F.col("place") == 1) | F.col("last"), F.col("body"))
    compared = compared.select("range", "place", "doc_id", "text_sha256", "starts", edge.alias("edge_text"))

    run = F.sum(F.col("starts").cast("long")).over(Window.partitionBy("range").orderBy("place"))
    in_run = Window.partitionBy("range", "run")
    runs = staged(compared.withColumn("run", run)
                  .withColumn("run_size", F.count(F.lit(1)).over(in_run))
                  .withColumn("run_keep", F.max("doc_id").over(in_run)), "text_runs")

    joined = _joined_runs(runs)
    return (runs.drop("edge_text").join(F.broadcast(joined), ["range", "run"], "left")
            .select("doc_id", F.coalesce("group_keep", "run_keep").alias("keep_id"),
                    F.coalesce("group_size", "run_size").alias("group_size"),
                    (F.col("starts") & F.coalesce("opens_group", F.lit(True))).alias("kept"), "text_sha256"))


def _joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of equal texts that go on in the next range, with the figures of the whole group.

    Reads at most two rows of each range, so one task orders them and the result may be broadcast.
    """
    edges = (runs.filter(F.col("edge_text").isNotNull()).groupBy("range", "run")
             .agg(F.first("edge_text").alias("text"), F.first("run_size").alias("run_size"),
                  F.max("run_keep").alias("run_keep")))
    in_order = Window.orderBy("range", "run")
    edges = edges.withColumn("opens_group", F.coalesce(F.lag("text").over(in_order) != F.col("text"), F.lit(True)))
    edges = edges.withColumn("group", F.sum(F.col("opens_group").cast("long")).over(in_order)).drop("text")
    group = Window.partitionBy("group")
    return (edges.withColumn("group_size", F.sum("run_size").over(group))
            .withColumn("group_keep", F.max("run_keep").over(group))
            .filter(F.col("group_size") > F.col("run_size"))
            .select("range", "run", "opens_group", "group_size", "group_keep"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate groups of the whole ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _row_key(doc_id: Column, text_sha256: Column) -> Column:
    """One text that is equal for rows with the same doc_id, null included, and the same text."""
    return F.concat_ws(":", doc_id.cast("string"), text_sha256)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger doc_id repeats; all columns are kept.

    Of rows that share doc_id and text one stays, whichever comes first.
    """
    kept = duplicate_groups(docs).filter("kept").select(_row_key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
    body = F.sha2(fold_ascii_case(F.col("text")).cast("binary"), 256)
    rows = docs.select(_row_key(F.col("doc_id"), body).alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
