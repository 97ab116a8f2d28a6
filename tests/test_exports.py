"""Writer jobs, checked by reading back what they wrote into a fresh folder."""

import os

import pytest
from fleetlog.plans.tracking import tracking_state_upsert
from fleetlog.sources.snapshots import current_snapshot, finish, new_snapshot


def test_readers_find_the_newest_finished_snapshot(spark, scratch):
    assert current_snapshot(spark, scratch, "t") is None
    first, second, third = (new_snapshot(scratch, name) for name in ("t", "t", "t-other"))
    spark.range(1).write.parquet(os.path.join(first, "part"))
    assert current_snapshot(spark, scratch, "t") is None
    finish(spark, first)
    spark.range(1).write.parquet(third)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(second)  # as if stopped
    assert current_snapshot(spark, scratch, "t") == first
    finish(spark, second)
    assert current_snapshot(spark, scratch, "t") == second
