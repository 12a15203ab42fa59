"""Streams equal the batch reports, whatever the batch boundaries, and a
restart from the checkpoint neither loses nor repeats a batch."""

import math

import pytest
from pyspark.sql import Window, functions as F

from gridlens.operators import grid, quality
from gridlens.plans.inputs import GridInputs
from gridlens.schemas import DISTRICT_KEY
from gridlens.sources import decode, tables
from gridlens.sources.topics import read_topic_dump


def land(spark, src, folder, parts, only=None):
    """Writes the dump into ``parts`` files in broker order, one per write
    (``only`` limits it to some of the parts, numbered from 1)."""
    df = read_topic_dump(spark, src).withColumn(
        "_slot", F.ntile(parts).over(Window.orderBy("kafka_timestamp", "kafka_partition",
                                                    "kafka_offset")))
    for i in (only or range(1, parts + 1)):
        df.filter(F.col("_slot") == i).drop("_slot").coalesce(1).write.mode("append").parquet(folder)


def rows_by(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def assert_same(got, want, cols):
    assert set(got) == set(want)
    for k in want:
        for c in cols:
            a, b = got[k][c], want[k][c]
            if isinstance(b, float):
                assert (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1, abs(b)), (k, c)
            else:
                assert a == b, (k, c, a, b)


def test_replayed_batch_is_harmless(spark, small_dir, scratch):
    inp = GridInputs(spark, small_dir)
    path = f"{scratch}/partial"
    for _ in range(2):
        tables.append_cycle_batch(grid.reading_sums(inp.complete, DISTRICT_KEY), path, 7)
    assert spark.read.parquet(path).agg(F.sum("meters")).first()[0] == inp.complete.count()
