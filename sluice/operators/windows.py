"""Event-time windows and lateness against a watermark, in batch.

Windows are epoch-aligned ``[start, start + size)`` buckets.  Lateness
follows a streaming watermark: when a message arrives, the watermark is the
largest event time among messages that arrived strictly earlier, minus the
allowed delay.  A message is late when that watermark has reached its
window's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import times

TWEET_WINDOW_MS = 20 * times.MS_PER_SECOND
WORD_WINDOW_MS = 10 * times.MS_PER_MINUTE
ALLOWED_LATENESS_MS = 500


def assign_window(df: DataFrame, ts: str, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the window holding ``ts``."""
    start = times.bucket_start(ts, size_ms)
    return (df.withColumn("window_start", start)
            .withColumn("window_end", times.bucket_end("window_start", size_ms)))


#: Arrival times are gathered by the minute to carry a running maximum across them.
ARRIVAL_BUCKET_MS = times.MS_PER_MINUTE


def with_prior_max(df: DataFrame, arrival: str, event: str, out: str = "prior_max",
                   bucket_ms: int = ARRIVAL_BUCKET_MS) -> DataFrame:
    """Add ``out``: the largest ``event`` among rows with a strictly earlier ``arrival``.

    Rows are first reduced to one maximum per distinct arrival time, so many
    rows with one arrival time cost one.  The running maximum is then taken
    within each bucket of arrival times and carried across buckets.  Only that last
    step runs in one task, over one row per bucket: its size follows the
    time span, not the number of rows.
    """
    latest = (df.groupBy(arrival).agg(F.max(event).alias("_latest"))
              .withColumn("_bucket", times.bucket_start(arrival, bucket_ms)))
    earlier = Window.partitionBy("_bucket").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    within = latest.withColumn("_within", F.max("_latest").over(earlier))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (latest.groupBy("_bucket").agg(F.max("_latest").alias("_bucket_latest"))
               .select("_bucket", F.max("_bucket_latest").over(before).alias("_before")))
    prior = within.join(carried, "_bucket").select(arrival, F.greatest("_within", "_before").alias(out))
    return df.join(prior, arrival, "left").select(*df.columns, out)


def with_lateness(first_accepted: DataFrame, size_ms: int = TWEET_WINDOW_MS,
                  delay_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Add window bounds, ``watermark`` at arrival and the ``late`` flag.

    Input has ``timestamp`` (event time) and ``arrival``.
    """
    windowed = assign_window(first_accepted, "timestamp", size_ms)
    prior = with_prior_max(windowed, "arrival", "timestamp", "_prior")
    watermark = F.timestamp_millis(times.epoch_ms("_prior") - F.lit(delay_ms))
    return (prior.withColumn("watermark", watermark).drop("_prior")
            .withColumn("late", F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False))))


def lateness_profile(lateness: DataFrame) -> DataFrame:
    """Per window: accepted, on-time and late messages and the largest delay."""
    delay_ms = F.expr("(unix_micros(arrival) - unix_micros(timestamp)) div 1000")
    return (lateness.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(~F.col("late")).alias("on_time"),
                 F.count_if(F.col("late")).alias("late"),
                 F.max(delay_ms).cast("bigint").alias("max_delay_ms"))
            .select("window_start", "total", "on_time", "late", "max_delay_ms"))
