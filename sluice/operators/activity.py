"""Ingest and author activity over routed messages.

Groupings by author or time are aggregates with map-side partial results, so a
hot key (one automated account sends about a tenth of all tweets) is combined
inside each input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import times, tokens
from sluice.operators import routing
from sluice.operators.sketches import distinct_estimate


def _on(route: str):
    return F.col("route") == F.lit(route)


def arrival_rate(messages: DataFrame) -> DataFrame:
    """Per minute of arrival: deliveries, distinct messages and repeats.

    A repeat is a delivery of a message already received earlier, so each
    message has exactly one non-repeat: its first delivery.  Repeats per
    minute are therefore deliveries minus first deliveries in that minute,
    which needs no ordering of the whole table.
    """
    minute = times.bucket_start("pull_time", times.MS_PER_MINUTE)
    per_pair = (messages.groupBy(minute.alias("minute"), "message_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_minute = per_pair.groupBy("minute").agg(F.sum("n").alias("deliveries"),
                                                F.count(F.lit(1)).alias("messages"))
    firsts = (messages.groupBy("message_id").agg(F.min("pull_time").alias("first_pull"))
              .groupBy(times.bucket_start("first_pull", times.MS_PER_MINUTE).alias("minute"))
              .agg(F.count(F.lit(1)).alias("firsts")))
    return (per_minute.join(firsts, "minute", "left")
            .select("minute", "deliveries", "messages",
                    (F.col("deliveries") - F.coalesce("firsts", F.lit(0))).alias("repeats")))


def delivery_lag_quantiles(first: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per publish hour: messages and approximate p50/p90/p99 of first-delivery lag (ms)."""
    lag = (F.unix_micros("arrival") - F.unix_micros("publish_time")) / F.lit(1000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (first.groupBy(times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("hour", "messages",
                    F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p90_ms"),
                    F.col("_q")[2].cast("double").alias("p99_ms")))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with delivery count and pull range."""
    return (messages.groupBy("message_id")
            .agg(F.min("publish_time").alias("publish_time"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("pull_time").alias("distinct_pulls"),
                 F.min("pull_time").alias("first_pull"),
                 F.max("pull_time").alias("last_pull"))
            .filter(F.col("deliveries") > 1))


def route_volume_hourly(routed: DataFrame) -> DataFrame:
    """Per publish hour: classified, general and rejected distinct messages."""
    return (routed.groupBy(times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour"))
            .agg(F.count_if(_on(routing.CLASSIFIED)).alias("classified"),
                 F.count_if(_on(routing.GENERAL)).alias("general"),
                 F.count_if(F.col("route") == routing.REJECTED).alias("rejected")))


def reject_reason_counts(routed: DataFrame) -> DataFrame:
    """Rejected messages per publish hour and reason."""
    rejected = routed.filter(F.col("route") == routing.REJECTED)
    return (rejected.groupBy(times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour"),
                             "reject_reason")
            .agg(F.count(F.lit(1)).alias("count")))


def user_hourly_counts(accepted: DataFrame) -> DataFrame:
    """Accepted and classified tweets per author and publish hour."""
    return (accepted.groupBy("user_id", times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("tweets"), F.count_if(_on(routing.CLASSIFIED)).alias("classified")))


def tweets_per_user(accepted: DataFrame) -> DataFrame:
    """Accepted tweets per author by route, with first and last message time."""
    return (accepted.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("tweets"),
                 F.count_if(_on(routing.CLASSIFIED)).alias("classified"),
                 F.count_if(_on(routing.GENERAL)).alias("general"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def screen_name_history(accepted: DataFrame) -> DataFrame:
    """Each (user, screen name) pair with its span and the user's name count.

    The name count is a window over the already aggregated pairs, whose
    number per user is the number of names that user had.
    """
    pairs = (accepted.groupBy("user_id", "screen_name")
             .agg(F.count(F.lit(1)).alias("tweets"),
                  F.min("timestamp").alias("first_seen"),
                  F.max("timestamp").alias("last_seen")))
    return pairs.withColumn("names_for_user", F.count(F.lit(1)).over(Window.partitionBy("user_id")))


def republished_tweets(accepted: DataFrame) -> DataFrame:
    """Tweet ids carried by two or more accepted messages."""
    return (accepted.groupBy("tweet_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish"))
            .filter(F.col("messages") >= 2))


def distinct_users_per_hour(accepted: DataFrame, estimate: bool = False) -> DataFrame:
    """Per publish hour: distinct authors (exact or HyperLogLog) and tweets."""
    hour = times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour")
    if estimate:
        users = distinct_estimate("user_id").cast("bigint").alias("users_estimate")
    else:
        users = F.count_distinct("user_id").alias("users")
    return accepted.groupBy(hour).agg(users, F.count(F.lit(1)).alias("tweets"))


def phrase_near_misses(accepted: DataFrame, phrase: str) -> DataFrame:
    """Accepted tweets holding the phrase only in another letter case."""
    text = F.col("tweet_txt")
    return (accepted.filter(F.lower(text).contains(phrase.lower()) & ~text.contains(phrase))
            .select("message_id", "tweet_id", "tweet_txt"))


def authors_per_word(accepted: DataFrame) -> DataFrame:
    """Distinct authors per publish hour and word; the null word counts all authors of the hour.

    Few words repeat within one author's hour, so combining them before the
    shuffle would hold nearly every word of a task's tweets in memory.  They
    are shuffled as they come instead, and after a sort, which can spill, only
    the first of each author, hour and word counts.
    """
    with_total = F.concat(F.array_distinct(tokens.words("tweet_txt")), F.array(F.lit(None).cast("string")))
    used = accepted.select(times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour"), "user_id",
                           F.explode(with_total).alias("word"))
    same = Window.partitionBy("hour", "word", "user_id").orderBy("user_id")
    firsts = used.withColumn("_again", F.lag(F.lit(True)).over(same)).filter("_again IS NULL")
    return firsts.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("authors"))


def trending_words(authors: DataFrame, hours: int = 24) -> DataFrame:
    """Words with more authors in an hour than their share of the ``hours`` before it suggests.

    ``authors`` comes from :func:`authors_per_word`.  ``expected`` is the
    hour's number of authors times the word's earlier share of authors, where
    one imaginary author has used every word.  ``score`` is the excess over it
    in units of its spread.  Hours without tweets add nothing.
    """
    day = Window.partitionBy("word").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * hours, -1)
    known = authors.withColumn("earlier", F.coalesce(F.sum("authors").over(day), F.lit(0)))
    totals = known.filter("word IS NULL").select("hour", F.col("authors").alias("all_authors"),
                                                 F.col("earlier").alias("all_earlier"))
    expected = F.col("all_authors") * (F.col("earlier") + 1) / (F.col("all_earlier") + 1)
    return (known.filter("word IS NOT NULL").join(totals, "hour").withColumn("expected", expected)
            .withColumn("score", (F.col("authors") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
            .filter("score > 0").select("hour", "word", "authors", "expected", "score"))
