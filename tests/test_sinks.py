"""Schema-checked table appends, field maps and declared-schema checks."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.plans import sink_queries
from sluice.sources import schemas


def _rows(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 1)
    return spark.createDataFrame([("1", "a", t, "7", "u"), ("2", "b", t, "8", "v")], schemas.ROUTED_TWEET)


def test_schema_guarded_append_outcomes(spark, sf001):
    got = {r.table_name: (r.outcome, r.rows) for r in sink_queries.schema_guarded_append(spark, sf001).collect()}
    check = {r.table_name: r.matches for r in sink_queries.sink_schema_check(spark, sf001).collect()}
    from sluice.plans import tweet_queries

    n = tweet_queries.classified_tweets(spark, sf001).count()
    assert set(got) == set(check)
    for name, (outcome, rows) in got.items():
        assert (outcome, rows) == (("appended", n) if check[name] else ("refused", 0))


def test_routed_table_append_doubles(spark, sf001):
    from sluice.plans import tweet_queries

    once = tweet_queries.classified_tweets(spark, sf001).collect()
    twice = sink_queries.routed_table_append(spark, sf001).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once + once))


def test_windowed_counts_table_equals_window_counts(spark, sf001):
    from sluice.plans import tweet_queries
    from tests import helpers

    table = sink_queries.windowed_counts_table(spark, sf001)
    assert table.columns == ["window_start", "window_end", "route", "count"]
    assert helpers.bag(table.collect()) == helpers.bag(tweet_queries.tweet_window_counts(spark, sf001).collect())
