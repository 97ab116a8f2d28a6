"""The part-usage upload run continuously over export files read as a stream.

Each micro-batch keeps the first line of every (order, SKU) key it brings
(earliest upload, then created_at, then file position), appends only keys not
stored yet to the raw table (a key once stored is never replaced), and
re-fills the vehicle attributes of the plates the batch touched, because a new
line can be the nearest neighbour of an older one. Raw and filled tables are
snapshot versions per batch id, so a restart repeats a batch idempotently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import compact_plate, lower_key_or_empty
from ..operators.assets import assets_by_compact_plate
from ..operators.attributes import fill_attributes
from ..operators.sequence import hot_keys
from ..session import cut_lineage, ensure_checkpoint_dir, scratch_path
from ..sources.tables import SCHEMAS, read_table, table_path
from .snapshots import latest_version, read_latest, stream_path, write_version

RAW_SCHEMA = SCHEMAS["part_usage"]
USAGE_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["part_usage"].split(", ")]


def _first_rows(batch: DataFrame) -> DataFrame:
    d = batch.withColumns({"_ok": lower_key_or_empty("order_number"), "_sk": lower_key_or_empty("sku")})
    g = d.groupBy("_ok", "_sk").agg(F.min_by(F.struct(*USAGE_COLUMNS),
                                            F.struct("uploaded_at", "created_at", "_file", "_row")).alias("f"))
    return g.select("_ok", "_sk", "f.*")


def start_usage_stream(spark: SparkSession, source: str, assets: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True):
    raw_root, filled_root = os.path.join(out_root, "raw"), os.path.join(out_root, "filled")
    lines = spark.readStream.schema(SCHEMAS["part_usage"]).parquet(stream_path(spark, source)).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    assets_dim = assets_by_compact_plate(assets)

    def fill(rows: DataFrame) -> DataFrame:
        hot = hot_keys(rows, compact_plate("vehicle_plate"))
        return fill_attributes(rows, assets_dim, same_day_date_missing=False, hot=hot).select(*USAGE_COLUMNS)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        stored = read_latest(spark, raw_root, RAW_SCHEMA, below=batch_id)
        keyed = stored.withColumns({"_ok": lower_key_or_empty("order_number"), "_sk": lower_key_or_empty("sku")})
        new = _first_rows(batch).join(keyed.select("_ok", "_sk"), ["_ok", "_sk"], "left_anti").select(*USAGE_COLUMNS)
        if latest_version(spark, raw_root, below=batch_id) is None:
            write_version(new, raw_root, batch_id)
            write_version(fill(read_latest(spark, raw_root, RAW_SCHEMA)), filled_root, batch_id)
            return
        new = cut_lineage(new)  # read again for the vehicles it touches
        write_version(stored.unionByName(new), raw_root, batch_id)
        raw = read_latest(spark, raw_root, RAW_SCHEMA)
        touched = new.select(compact_plate("vehicle_plate").alias("_pk")).distinct()
        raw_k = raw.withColumn("_pk", compact_plate("vehicle_plate"))
        refill_src = raw_k.join(touched, "_pk", "left_semi").drop("_pk")
        refill_src = refill_src.unionByName(new.filter(compact_plate("vehicle_plate").isNull()))
        previous = read_latest(spark, filled_root, RAW_SCHEMA, below=batch_id)
        prev_k = previous.withColumn("_pk", compact_plate("vehicle_plate"))
        kept = prev_k.join(touched, "_pk", "left_anti").drop("_pk")
        write_version(kept.unionByName(fill(refill_src)), filled_root, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def part_usage_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the usage ingest stream over the whole export of ``data_dir`` and return the stored table."""
    ensure_checkpoint_dir(spark)
    root = scratch_path(spark, "usage-stream")
    q = start_usage_stream(spark, table_path(data_dir, "part_usage"), read_table(spark, data_dir, "fleet_assets"),
                           os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return read_latest(spark, os.path.join(root, "out", "filled"), RAW_SCHEMA)
