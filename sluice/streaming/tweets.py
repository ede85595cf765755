"""Tables that follow single tweets and authors through a message stream.

Copies of a message should be the same, or be left out beforehand
(:mod:`sluice.streaming.deliveries`).  Both keep one small state per key and write only what a micro-batch changes,
so a restart from the checkpoint continues with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import routing
from sluice.streaming import sinks

#: Where a delete notice names the tweet it withdraws.
WITHDRAWN_PATH = "delete.status.id_str"
VERSION = ["route", "tweet_txt", "timestamp", "user_id", "screen_name"]


def tweet_states(stream: DataFrame) -> DataFrame:
    """Each tweet's latest version and whether a delete notice names it.

    ``stream`` has ``message_id, publish_time, data``.  The latest version has
    the largest publish time, then message id.  A withdrawn tweet stays
    withdrawn, even if it is published again or arrives after its notice.
    For :func:`sluice.streaming.sinks.start_updates`; see :func:`live_tweets`.
    """
    distinct = stream.select("message_id", "publish_time", "data")
    routed = routing.route_messages(distinct, extra={"withdrawn": WITHDRAWN_PATH})
    changes = F.array(
        F.struct(F.col("tweet_id"), F.struct("publish_time", "message_id", *VERSION).alias("version")),
        F.struct(F.col("withdrawn").alias("tweet_id"), F.lit(None).alias("version")))
    return (routed.select(F.inline(changes)).dropna(subset="tweet_id")
            .groupBy("tweet_id").agg(F.max("version").alias("version"),
                                     F.bool_or(F.col("version").isNull()).alias("withdrawn")))


def live_tweets(firings: DataFrame) -> DataFrame:
    """The live tweets after all ``firings`` of :func:`tweet_states`: one row per tweet."""
    last = sinks.latest_values(firings, ["tweet_id"], ["version", "withdrawn"])
    return last.filter(~F.col("withdrawn")).select(
        "tweet_id", "version.route", "version.tweet_txt", "version.timestamp", "version.user_id", "version.screen_name")


def first_classified_tweets(stream: DataFrame) -> DataFrame:
    """One alert per author, in the micro-batch that brings their first classified tweet.

    ``stream`` has ``message_id, publish_time, pull_time, data``.  Within a
    micro-batch the first tweet goes by arrival, publish time and message id.
    The batch time leads the order, so a later batch never revises an alert.
    For :func:`sluice.streaming.sinks.start_updates`, whose firings are the alerts.
    """
    distinct = stream.select("message_id", "publish_time", "pull_time", "data")
    found = (routing.route_messages(distinct).filter(F.col("route") == routing.CLASSIFIED)
             .withColumn("noted", F.current_timestamp()))
    first = F.min(F.struct("noted", "pull_time", "publish_time", "message_id", "tweet_id", "tweet_txt", "screen_name",
                           "timestamp"))
    return (found.groupBy("user_id").agg(first.alias("first")).filter(F.col("first.noted") == F.current_timestamp())
            .select("user_id", "first.message_id", "first.tweet_id", "first.tweet_txt", "first.screen_name",
                    "first.timestamp", F.col("first.pull_time").alias("arrival")))
