"""Preparing the document corpus for training: what is poor or repeated goes, sources are mixed, and texts become token ids.

``STAGES`` lists the steps in order. Each reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.encoding import encode_and_decode
from fleetlog.llm.exact_dedup import drop_duplicates
from fleetlog.llm.minhash import near_duplicate_groups
from fleetlog.llm.mixing import mix_sources
from fleetlog.llm.quality import good_documents
from fleetlog.llm.staging import staged


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``; a null doc_id counts as a value like any other."""
    ids = ids.select(F.col("doc_id").alias("_wanted_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_wanted_id"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each judged by its own text; a null text is judged as an empty one."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _with_ids(docs, near_duplicate_groups(docs).filter("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources reads it; rows with the same doc_id go together."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row"))
    mixed = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs).select("doc_id", "input_ids", F.col("decoded").cast("string").alias("decoded"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_one_of_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; between two stages the documents are written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
