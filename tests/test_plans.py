"""Physical plans: pruned scans, one shuffle per count, JVM-only hot paths."""

from __future__ import annotations

import datetime as dt

from sluice.operators import activity
from sluice.plans import text_queries, tweet_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_one_shuffle_over_one_column(spark, sf001):
    plan = _plan(text_queries.count_words(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan


def test_routing_reads_only_needed_columns_and_parses_once(spark, sf001):
    df = tweet_queries.tweet_window_counts(spark, sf001)
    plan = _plan(df)
    assert "delivery_attempt" not in plan and "ordering_key" not in plan
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_rankings_limit_before_numbering(spark, sf001):
    plan = _plan(text_queries.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    per_hour = _plan(tweet_queries.top_words_per_hour(spark, sf001))
    assert "WindowGroupLimit" in per_hour


def test_author_counts_combine_before_shuffle(spark, sf001):
    plan = _plan(tweet_queries.user_hourly_counts(spark, sf001))
    assert "partial_count" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_forgetting_redeliveries_needs_no_sort(spark, sf001):
    for query in (tweet_queries.tweet_windows, tweet_queries.tweet_window_counts, tweet_queries.route_volume_hourly,
                  tweet_queries.delivery_lag_quantiles):
        assert "SortAggregate" not in _plan(query(spark, sf001))
    lag = _plan(tweet_queries.delivery_lag_quantiles(spark, sf001))
    assert "data:string" not in lag


def test_words_of_authors_are_shuffled_before_they_are_combined(spark):
    # Tweets made up for this test.
    first, second = (dt.datetime(2026, 3, 2, h, 5, tzinfo=dt.timezone.utc) for h in (9, 10))
    tweets = [(first, "1", "red red kite"), (first, "1", "red fox"), (first, "2", "red"), (second, "1", "red"),
              (second, "3", None)]
    counts = activity.authors_per_word(
        spark.createDataFrame(tweets, "publish_time timestamp, user_id string, tweet_txt string"))
    where_read = _plan(counts).rpartition("Exchange ")[2]
    assert "Generate explode" in where_read
    assert "Aggregate" not in where_read and "Sort" not in where_read
    got = {(r.h, r.word): r.authors for r in counts.selectExpr("hour(hour) AS h", "word", "authors").collect()}
    assert got == {(9, "red"): 2, (9, "kite"): 1, (9, "fox"): 1, (9, None): 2, (10, "red"): 1, (10, None): 2}
