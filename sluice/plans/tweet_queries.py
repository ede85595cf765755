"""Named batch queries over the tweet archive (``tweet_messages``).

Routing follows one rule everywhere: a distinct message is accepted when
its payload is one strict JSON object whose ``id_str``, ``text``,
``user.id_str`` and ``user.screen_name`` are JSON strings; accepted tweets
whose text contains the job-search phrase are classified, the rest general.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import times, tokens
from sluice.functions.tweet_fields import JOB_PHRASE
from sluice.operators import activity, counting, routing, sketches, windows
from sluice.plans import router
from sluice.session import ensure_checkpoint_dir
from sluice.sinks.tables import new_database
from sluice.sources.tables import read_table


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message archive with its declared schema."""
    return read_table(spark, base_dir, "tweet_messages")


def routed_archive(spark: SparkSession, base_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Every distinct message routed, with publish time and arrival kept.

    ``fields`` names the routed fields the caller uses (``route`` is always
    included); only those travel through the deduplicating shuffle.
    """
    if fields is not None and "route" not in fields:
        fields = ["route", *fields]
    return routing.route_archive(messages(spark, base_dir), fields=fields)


def accepted_archive(spark: SparkSession, base_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Accepted distinct messages (classified or general), with the named fields."""
    return routing.accepted(routed_archive(spark, base_dir, fields))


# -- routing -----------------------------------------------------------------

def tweet_router_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the whole archive as one batch into new tables; return their rows."""
    return router.backfill(messages(spark, base_dir), router.table_names(new_database(spark, "backfill")))


def tweet_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four required fields of every delivered payload (copies included)."""
    rows = messages(spark, base_dir).select("message_id", "pull_time", "data")
    fields = routing.extract_fields(rows)
    return fields.select("message_id", "pull_time", "parsed",
                         F.col("tweet_id").alias("id_str"), F.col("tweet_txt").alias("text"),
                         F.col("user_id").alias("user_id_str"), "screen_name")


def tweet_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejects table: each rejected distinct message with payload, time and first reason."""
    return routing.rejects(routed_archive(spark, base_dir, ["raw", "timestamp", "reject_reason"]))


def classified_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classified table: accepted tweets whose text contains the job-search phrase."""
    return routing.tweets_on_route(routed_archive(spark, base_dir, routing.TWEET_COLUMNS), routing.CLASSIFIED)


def general_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The general table: accepted tweets whose text does not contain the phrase."""
    return routing.tweets_on_route(routed_archive(spark, base_dir, routing.TWEET_COLUMNS), routing.GENERAL)


def tweet_iso_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted message's time as ISO-8601 UTC with milliseconds."""
    acc = accepted_archive(spark, base_dir, ["tweet_id", "timestamp"])
    return acc.select("message_id", "tweet_id", times.iso_utc("timestamp").alias("iso"))


def phrase_near_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted tweets holding the phrase only in another letter case (routed general)."""
    return activity.phrase_near_misses(accepted_archive(spark, base_dir, ["tweet_id", "tweet_txt"]), JOB_PHRASE)


def route_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified, general and rejected distinct messages per publish hour."""
    return activity.route_volume_hourly(routed_archive(spark, base_dir, []))


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected distinct messages per publish hour and reason."""
    return activity.reject_reason_counts(routed_archive(spark, base_dir, ["reject_reason"]))


# -- event-time windows and lateness ---------------------------------------------

def tweet_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted message's 20-second event-time window, late messages included."""
    acc = windows.assign_window(accepted_archive(spark, base_dir, ["timestamp"]), "timestamp",
                                windows.TWEET_WINDOW_MS)
    return acc.select("message_id", "route", "timestamp", "window_start", "window_end")


def tweet_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages per 20-second window and route over the whole archive."""
    acc = windows.assign_window(accepted_archive(spark, base_dir, ["timestamp"]), "timestamp",
                                windows.TWEET_WINDOW_MS)
    return (acc.groupBy("window_start", "window_end", "route")
            .agg(F.count(F.lit(1)).alias("count")))


def _lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages with their window, watermark at arrival and late flag.

    The lateness computation reads its input more than once, so the narrow
    accepted rows are written once to the shared checkpoint folder instead of
    re-parsing the archive.
    """
    ensure_checkpoint_dir(spark)
    narrow = (accepted_archive(spark, base_dir, ["timestamp"])
              .select("message_id", "timestamp", "arrival").checkpoint())
    return windows.with_lateness(narrow)


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages that arrived after the watermark passed their window."""
    late = _lateness(spark, base_dir)
    return (late.filter(F.col("late"))
            .select("message_id", "timestamp", "window_end", "arrival", "watermark"))


def window_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 20-second window: accepted, on-time and late messages and the largest delay."""
    return windows.lateness_profile(_lateness(spark, base_dir))


# -- ingest ---------------------------------------------------------------------

def arrival_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries, distinct messages and repeats per minute of arrival."""
    return activity.arrival_rate(messages(spark, base_dir))


ARRIVAL_RATE_PER_MINUTE_SQL = r"""
WITH t AS (SELECT message_id, timezone('UTC', pull_time) AS pull FROM tweet_messages),
f AS (
  SELECT date_trunc('minute', first_pull) AS minute, count(*) AS firsts
  FROM (SELECT message_id, min(pull) AS first_pull FROM t GROUP BY message_id)
  GROUP BY 1),
m AS (
  SELECT date_trunc('minute', pull) AS minute, count(*) AS deliveries, count(DISTINCT message_id) AS messages
  FROM t GROUP BY 1)
SELECT m.minute, m.deliveries::BIGINT AS deliveries, m.messages::BIGINT AS messages,
       (m.deliveries - coalesce(f.firsts, 0))::BIGINT AS repeats
FROM m LEFT JOIN f USING (minute)
"""


def delivery_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish hour: messages and approximate p50/p90/p99 first-delivery lag."""
    return activity.delivery_lag_quantiles(routing.first_arrivals(messages(spark, base_dir)))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered more than once, with delivery counts and pull range."""
    return activity.duplicate_deliveries(messages(spark, base_dir))


DUPLICATE_DELIVERIES_SQL = r"""
SELECT message_id, timezone('UTC', min(publish_time)) AS publish_time, count(*)::BIGINT AS deliveries,
       count(DISTINCT pull_time)::BIGINT AS distinct_pulls,
       timezone('UTC', min(pull_time)) AS first_pull, timezone('UTC', max(pull_time)) AS last_pull
FROM tweet_messages GROUP BY message_id HAVING count(*) > 1
"""


# -- authors ------------------------------------------------------------------

def user_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and classified tweets per author and publish hour."""
    return activity.user_hourly_counts(accepted_archive(spark, base_dir, ["user_id"]))


def tweets_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted tweets per author by route, with first and last message time."""
    return activity.tweets_per_user(accepted_archive(spark, base_dir, ["user_id", "timestamp"]))


def screen_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's screen names with first and last use and the author's name count."""
    return activity.screen_name_history(
        accepted_archive(spark, base_dir, ["user_id", "screen_name", "timestamp"]))


def top_users_by_classified(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most classified tweets, ranked."""
    acc = accepted_archive(spark, base_dir, ["user_id"]).filter(F.col("route") == routing.CLASSIFIED)
    per_user = acc.groupBy("user_id").agg(F.count(F.lit(1)).alias("classified"))
    ranked = counting.top_k(per_user, k, [F.col("classified").desc(), F.col("user_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "user_id", "classified")


def distinct_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct authors and accepted tweets per publish hour."""
    return activity.distinct_users_per_hour(accepted_archive(spark, base_dir, ["user_id"]))


def approx_distinct_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors (HyperLogLog++) and exact tweets per hour."""
    return activity.distinct_users_per_hour(accepted_archive(spark, base_dir, ["user_id"]), estimate=True)


def republished_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweet ids accepted under two or more message ids."""
    return activity.republished_tweets(accepted_archive(spark, base_dir, ["tweet_id"]))


# -- words of tweets -------------------------------------------------------------

def tweet_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over the text of all accepted tweets."""
    return counting.count_words(accepted_archive(spark, base_dir, ["tweet_txt"]), "tweet_txt")


def route_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of accepted tweets per route."""
    return counting.count_words(accepted_archive(spark, base_dir, ["tweet_txt"]), "tweet_txt", keys=["route"])


def tweet_window_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of accepted tweets per ten-minute window of message time."""
    acc = windows.assign_window(accepted_archive(spark, base_dir, ["tweet_txt", "timestamp"]), "timestamp",
                                windows.WORD_WINDOW_MS)
    return counting.count_words(acc, "tweet_txt", keys=["window_start", "window_end"])


def top_words_per_hour(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of accepted tweets in each publish hour."""
    acc = accepted_archive(spark, base_dir, ["tweet_txt"]).withColumn(
        "hour", times.bucket_start("publish_time", times.MS_PER_HOUR))
    counts = counting.count_words(acc, "tweet_txt", keys=["hour"])
    ranked = counting.top_k_per_group(counts, ["hour"], k, counting.word_rank_order())
    return ranked.select("hour", F.col("rank").cast("int"), "word", "count")


def trending_words_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour that more authors use than the day before suggests."""
    ensure_checkpoint_dir(spark)
    authors = activity.authors_per_word(accepted_archive(spark, base_dir, ["user_id", "tweet_txt"])).checkpoint()
    ranked = counting.top_k_per_group(activity.trending_words(authors), ["hour"], k,
                                      [F.round("score", 6).desc(), F.col("word").asc()])
    return ranked.select("hour", F.col("rank").cast("int"), "word", "authors", "expected", "score")


def approx_top_words(spark: SparkSession, base_dir: str, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter words of accepted tweets with their counts."""
    words = tokens.explode_words(accepted_archive(spark, base_dir, ["tweet_txt"]), "tweet_txt")
    return sketches.heavy_hitters(words, phi)


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals and distinct-word estimates for the corpus and the tweets."""
    from sluice.plans.text_queries import corpus_distinct_estimate

    tweet_words = tokens.explode_words(accepted_archive(spark, base_dir, ["tweet_txt"]), "tweet_txt")
    tweets = tweet_words.agg(F.lit("tweets").alias("source"), F.count(F.lit(1)).alias("tokens"),
                             sketches.distinct_estimate("word").cast("bigint").alias("distinct_estimate"))
    return corpus_distinct_estimate(spark, base_dir).unionByName(tweets)


# -- routing audits ------------------------------------------------------------

def truncated_phrase_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """General tweets whose untruncated text holds the job-search phrase.

    The rule reads only ``text``, which a long tweet truncates; when the
    phrase survives only in ``extended_tweet.full_text`` the tweet is routed
    general.  Output: ``message_id, tweet_id, tweet_txt, full_text``.
    """
    routed = routing.route_archive(messages(spark, base_dir), extra={"full_text": "extended_tweet.full_text"},
                                   fields=["route", "tweet_id", "tweet_txt", "full_text"])
    return (routed.filter((F.col("route") == routing.GENERAL) & F.col("full_text").contains(JOB_PHRASE))
            .select("message_id", "tweet_id", "tweet_txt", "full_text"))


def stream_notices_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream notices (``delete``, ``limit``, ...) per publish hour.

    Notices carry no tweet, so the router rejects them at ``id_str``; this
    counts them by kind so they can be told apart from broken tweets.
    """
    from sluice.functions import tweet_fields as tf

    rejected = routed_archive(spark, base_dir, ["raw"]).filter(F.col("route") == routing.REJECTED)
    parsed = rejected.select("publish_time", F.explode(F.array(tf.parse_payload(F.col("raw")))).alias("_v"))
    kinds = parsed.select("publish_time", tf.notice_kind(F.col("_v")).alias("kind")).filter(F.col("kind").isNotNull())
    return (kinds.groupBy(times.bucket_start("publish_time", times.MS_PER_HOUR).alias("hour"), "kind")
            .agg(F.count(F.lit(1)).alias("notices")))
