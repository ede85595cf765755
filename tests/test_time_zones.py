"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from sluice.plans import text_queries, tweet_queries
from tests import helpers

QUERIES = [tweet_queries.tweet_iso_times, tweet_queries.route_volume_hourly, tweet_queries.arrival_rate_per_minute,
           tweet_queries.tweet_windows, text_queries.window_labels, text_queries.windowed_count_job,
           text_queries.line_timestamps]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_zone(spark, sf001, query):
    utc = helpers.bag(query(spark, sf001).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        other = helpers.bag(query(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
