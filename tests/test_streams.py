"""Streams equal their batch jobs, also when stopped and restarted between files."""

import os
from collections import Counter

from pyspark.sql import functions as F

from fleetlog.plans.tracking import tracking_state_upsert
from fleetlog.sources.tables import read_table
from fleetlog.streaming.snapshots import read_latest
from fleetlog.streaming.tracking_stream import STATE_SCHEMA, start_tracking_stream
from tests.compare import spark_rows


def test_tracking_stream_restart_equals_batch(spark, small_dir, scratch):
    updates = read_table(spark, small_dir, "tracking_updates")
    src = os.path.join(scratch, "src")
    # Two arrivals, the second holding the older half (late data).
    updates.filter(F.col("changed_at") >= "2025-01-01").write.parquet(os.path.join(src, "part=1"))
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    start_tracking_stream(spark, src, state, ck).awaitTermination()
    updates.filter(F.col("changed_at") < "2025-01-01").write.parquet(os.path.join(src, "part=2"))
    start_tracking_stream(spark, src, state, ck).awaitTermination()
    got = read_latest(spark, state, STATE_SCHEMA)
    expect = tracking_state_upsert(spark, small_dir).select(*got.columns)
    assert Counter(spark_rows(got)) == Counter(spark_rows(expect))
