"""Validation and routing of tweet messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sluice.operators import routing
from tests import helpers

BASE = {"id_str": "1", "text": "hello", "user": {"id_str": "7", "screen_name": "user_7"}}


def _with(**changes):
    msg = json.loads(json.dumps(BASE))
    for key, value in changes.items():
        target = msg
        parts = key.split("__")
        for p in parts[:-1]:
            target = target[p]
        if value is _DROP:
            del target[parts[-1]]
        else:
            target[parts[-1]] = value
    return json.dumps(msg)


_DROP = object()

# Payloads made up for the test, one per edge case of the routing rule.
CASES = [
    (json.dumps(BASE), "general", None),
    (_with(text=""), "general", None),
    (_with(created_at="Mon Mar 02 00:00:00 +0000 2026"), "general", None),
    (_with(text="I am looking for a job in investment banking!"), "classified", None),
    (_with(text="overlooking for a job in investment bankings"), "classified", None),
    (_with(text="Looking for a job in Investment Banking"), "general", None),
    (_with(text="looking for a job in  investment banking"), "general", None),
    (_with(id_str=1), "rejected", "bad_field:id_str"),
    (_with(id_str=_DROP), "rejected", "bad_field:id_str"),
    ('{"ID_STR": "1", "text": "x", "user": {"id_str": "7", "screen_name": "u"}}', "rejected", "bad_field:id_str"),
    (_with(text=None), "rejected", "bad_field:text"),
    (_with(text={"body": "x"}), "rejected", "bad_field:text"),
    (_with(text=["x"]), "rejected", "bad_field:text"),
    (_with(user=_DROP), "rejected", "bad_field:user.id_str"),
    (_with(user="bob"), "rejected", "bad_field:user.id_str"),
    (_with(user__id_str=None), "rejected", "bad_field:user.id_str"),
    (_with(user__screen_name=_DROP), "rejected", "bad_field:user.screen_name"),
    (_with(user__screen_name=""), "general", None),
    (json.dumps(BASE)[:20], "rejected", "malformed_json"),
    ("", "rejected", "malformed_json"),
    (None, "rejected", "malformed_json"),
    ("null", "rejected", "malformed_json"),
    ("42", "rejected", "malformed_json"),
    ("[" + json.dumps(BASE) + "]", "rejected", "malformed_json"),
    ('{"id_str": "1", "id_str": "2", "text": "x", "user": {"id_str": "7", "screen_name": "u"}}',
     "rejected", "malformed_json"),
    ('{"id_str": "1", "text": "x", "user": {"id_str": "7", "id_str": "8", "screen_name": "u"}}',
     "rejected", "malformed_json"),
    ("{'id_str': '1', 'text': 'x', 'user': {'id_str': '7', 'screen_name': 'u'}}", "rejected", "malformed_json"),
    ('{id_str: "1", "text": "x", "user": {"id_str": "7", "screen_name": "u"}}', "rejected", "malformed_json"),
    ('{"id_str": "1", "text": "x", "user": {"id_str": "7", "screen_name": "u"},}', "rejected", "malformed_json"),
    ('{"id_str": "1", "text": "x", "n": NaN, "user": {"id_str": "7", "screen_name": "u"}}',
     "rejected", "malformed_json"),
    (json.dumps(BASE) + " trailing words", "general", None),
    ('  \n' + json.dumps(BASE), "general", None),
    ('{"delete": {"status": {"id": 1, "id_str": "1"}}}', "rejected", "bad_field:id_str"),
    ('{"id_str": "\\u00e9\\n", "text": "caf\\u00e9", "user": {"id_str": "7", "screen_name": "u"}}', "general", None),
]


@pytest.fixture(scope="module")
def routed(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 7, 179575)
    rows = [(i, t0, t0 + dt.timedelta(seconds=1), data) for i, (data, _, _) in enumerate(CASES)]
    # Message 0 delivered twice more: copies add nothing.
    rows += [(0, t0, t0 + dt.timedelta(seconds=5), CASES[0][0])] * 2
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, pull_time timestamp, data string")
    return {r.message_id: r for r in routing.route_archive(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(routed, i):
    data, route, reason = CASES[i]
    row = routed[i]
    assert (row.route, row.reject_reason) == (route, reason)
    assert helpers.route_payload(data)[0] == route
    if route == "rejected":
        assert row.tweet_id is None and row.tweet_txt is None
    else:
        assert row.tweet_id is not None and row.reject_reason is None


def test_fields_are_unescaped_and_unchanged(routed):
    row = routed[len(CASES) - 1]
    assert (row.tweet_id, row.tweet_txt) == ("é\n", "café")


def test_one_row_per_message_and_millisecond_time(routed):
    assert len(routed) == len(CASES)
    assert routed[0].timestamp == dt.datetime(2026, 3, 2, 0, 0, 7, 179000)


def test_payload_is_parsed_once(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2), "{}")],
                               "message_id long, publish_time timestamp, data string")
    plan = routing.tweets_on_route(routing.route_messages(df), routing.CLASSIFIED)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("parseJson") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_router_matches_brute_force(spark, sf001, odd):
    from sluice.plans import tweet_queries

    for base in (sf001, odd):
        got = helpers.bag(tweet_queries.routed_archive(spark, base).select(*routing.ROUTED_COLUMNS).collect())
        assert got == helpers.routed_by_brute_force(base)


def test_tweet_fields_match_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from sluice.plans import tweet_queries

    rows = pq.read_table(f"{sf001}/tweet_messages.parquet").to_pylist()
    expected = helpers.bag(
        (r["message_id"], r["pull_time"], helpers.strict_object(r["data"]) is not None,
         *([helpers.json_string(helpers.strict_object(r["data"]), p) for p in helpers.PATHS]
           if helpers.strict_object(r["data"]) is not None else [None] * 4))
        for r in rows)
    assert helpers.bag(tweet_queries.tweet_fields(spark, sf001).collect()) == expected


def test_wide_input_routes_before_dedup_with_same_rows(spark, sf001, odd):
    from sluice.sources.tables import read_table

    for base in (sf001, odd):
        wide = read_table(spark, base, "tweet_messages").repartition(spark.sparkContext.defaultParallelism * 2)
        assert wide.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        got = helpers.bag(routing.route_archive(wide).select(*routing.ROUTED_COLUMNS).collect())
        assert got == helpers.routed_by_brute_force(base)
        narrow = routing.route_archive(wide, fields=["route", "timestamp"]).select("message_id", "route", "timestamp")
        assert helpers.bag(narrow.collect()) == helpers.bag((k[0], k[1], k[4]) for k in got.elements())
