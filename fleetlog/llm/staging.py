"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.session import ensure_checkpoint_dir, scratch_path


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` in the folder of ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    return scratch_path(spark, name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder of ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that survive a lost executor, and what is read twice is
    computed once. The files stay until that folder is cleared, as lazy results may still read them.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Slots of the filter below: a bitmap of 8 MB, however many ids it stands for.
FILTER_SLOTS = 1 << 26
_BITMAP_SLOTS = 1 << 15  # of each bitmap that Spark builds


def only_likely(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``ids``, to be called before a join with ``ids``.

    A row passes if some wanted id has the same slot of a bitmap, so all wanted rows do. The more ids, the
    more others pass as well; the join then drops those.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS))
    parts = ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((FILTER_SLOTS // _BITMAP_SLOTS, _BITMAP_SLOTS // 8), np.uint8)
    for part, bits in parts.collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def likely(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy()
        return pd.Series(shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1)

    return rows.filter(likely(slot))
