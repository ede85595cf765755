"""Per-element counts, epoch-millisecond event times, text streams, streaming table appends."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions import times
from sluice.operators import counting
from sluice.session import run_dir
from sluice.sources import text
from sluice.streaming import sinks


def test_count_per_element(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "x string")
    got = {r.x: r["count"] for r in counting.count_per_element(df, "x").collect()}
    assert got == {"a": 2, "b": 1, None: 1}


def test_event_time_from_millis(spark):
    df = spark.createDataFrame([(1772409607179,)], "ms long")
    assert df.select(times.from_epoch_millis("ms").alias("t")).collect()[0].t == dt.datetime(2026, 3, 2, 0, 0, 7, 179000)


def test_text_stream_counts_words(spark):
    folder = run_dir(spark, "text-stream")
    os.makedirs(f"{folder}/in", exist_ok=True)
    with open(f"{folder}/in/a.txt", "w") as fh:
        fh.write("hi there\nhi\n\n")
    lines = text.read_lines_stream(spark, f"{folder}/in", files_per_batch=1)
    q = sinks.start_updates(counting.count_words(lines, "line"), f"{folder}/out", f"{folder}/cp")
    sinks.run_to_end(q)
    got = sinks.latest_values(sinks.read_firings(spark, f"{folder}/out"), ["word"], ["count"])
    assert {(r.word, r["count"]) for r in got.collect()} == {("hi", 2), ("there", 1)}


def test_prior_maximum_with_shared_arrival_times(spark):
    from sluice.operators import windows

    # Seconds made up for the test: most rows arrive at once, one in a later minute, the last long after.
    rows = [(10, 7)] + [(20, e) for e in range(50)] + [(70, 3), (4000, 1)]
    df = spark.createDataFrame(rows, "a long, e long").select(
        F.timestamp_seconds("a").alias("arrival"), F.timestamp_seconds("e").alias("event"))
    out = windows.with_prior_max(df, "arrival", "event").select(
        F.unix_seconds("arrival"), F.unix_seconds("prior_max")).collect()
    assert len(out) == len(rows)
    assert {tuple(r) for r in out} == {(10, None), (20, 7), (70, 49), (4000, 49)}


def test_notice_kinds_leave_out_broken_tweets(spark):
    from sluice.functions import tweet_fields as tf

    # Payloads made up for the test.
    rows = [('{"delete": {"status": {}}}',), ('{"limit": {"track": 3}}',), ('{"text": "broken tweet"}',), ('{}',), ("[1]",)]
    df = spark.createDataFrame(rows, "data string").select(tf.notice_kind(tf.parse_payload(F.col("data"))).alias("kind"))
    assert [r.kind for r in df.collect()] == ["delete", "limit", None, None, None]
