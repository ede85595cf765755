"""UTC rendering, buckets and repeatable synthetic times."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sluice.functions import times


def test_iso_rendering_ignores_session_zone(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        F.timestamp_micros(F.lit(1704067207179575)).alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(times.iso_utc("ts").alias("iso"),
                        times.window_key(times.bucket_start("ts", 600000),
                                         times.bucket_end(times.bucket_start("ts", 600000), 600000)).alias("k"),
                        times.window_label("counts", times.bucket_start("ts", 600000),
                                           times.bucket_end(times.bucket_start("ts", 600000), 600000)).alias("l"),
                        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.iso == "2024-01-01T00:00:07.179Z"
    assert row.k == "20240101T000000-20240101T001000"
    assert row.l == "counts-00:00-00:10"


def test_buckets_are_epoch_aligned(spark):
    df = spark.createDataFrame([(19999,), (20000,), (20499,)], "ms long").select(
        times.bucket_start(F.timestamp_millis("ms"), 20000).alias("s"))
    assert [r.s for r in df.collect()] == [dt.datetime(1970, 1, 1, 0, 0, 0), dt.datetime(1970, 1, 1, 0, 0, 20),
                                           dt.datetime(1970, 1, 1, 0, 0, 20)]


def test_spread_timestamp_matches_md5_rule(spark):
    rows = [(7, 0), (7, 1), (123456789012, 42)]
    df = spark.createDataFrame(rows, "file_id long, line_no int").select(
        "file_id", "line_no", F.unix_millis(times.spread_timestamp(["file_id", "line_no"])).alias("ms"))
    for r in df.collect():
        h = int(hashlib.md5(f"{r.file_id}:{r.line_no}".encode()).hexdigest()[:15], 16)
        assert r.ms == times.DEFAULT_MIN_MS + h % times.DEFAULT_SPAN_MS
