"""Window firings of the streaming counts: append, update and discarding panes.

Each micro-batch is landed on its own; the event times per batch, and what
each mode must emit, follow a 20-second window with 500 ms lateness.
"""

from __future__ import annotations

import collections
import glob

import pytest
from pyspark.sql import functions as F

from sluice.session import run_dir
from sluice.streaming import sinks

BATCHES = [[1000, 19999, 20000], [20499], [20499], [5000], [20500], [21000], [6000], [60000]]


def _run(spark, work, start):
    """Land made-up accepted tweets batch by batch; drain each with a query from ``start``."""
    for times in BATCHES:
        df = spark.createDataFrame([(ms,) for ms in times], "ms long").select(
            F.timestamp_millis("ms").alias("timestamp"), F.lit("general").alias("route"))
        df.coalesce(1).write.mode("append").parquet(f"{work}/in")
        sinks.run_to_end(start(spark.readStream.schema("timestamp timestamp, route string").parquet(f"{work}/in")))


@pytest.fixture()
def work(spark):
    return run_dir(spark, "panes")


def test_merged_firings_keep_the_last_value_of_every_key(spark, work):
    for i in range(7):
        spark.createDataFrame([(f"k{i % 3}",), ("all",)], "line string").coalesce(1).write.mode("append").parquet(f"{work}/in")
    lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    count = lines.groupBy("line").agg(F.count("*").alias("count"))
    sinks.run_to_end(sinks.start_updates(count, f"{work}/fire", f"{work}/cp", keys=["line"], merge_every=2))
    assert len(glob.glob(f"{work}/fire/batch_id=*")) <= 3
    last = sinks.latest_values(sinks.read_firings(spark, f"{work}/fire"), ["line"], ["count"])
    assert {r.line: r["count"] for r in last.collect()} == {"all": 7, "k0": 3, "k1": 2, "k2": 2}
