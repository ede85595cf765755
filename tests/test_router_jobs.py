"""The router's tables filled by batches and streams: equality, restarts, guards, replays."""

from __future__ import annotations

import collections
import json
import re
import time

import pytest
from pyspark.sql import functions as F

from sluice.functions import tweet_fields
from sluice.plans import tweet_queries
from sluice.session import run_dir
from tests import helpers

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def expected(sf001):
    return helpers.routed_by_brute_force(sf001)


@pytest.fixture()
def topic(spark, sf001):
    """The archive landed as several files."""
    folder = run_dir(spark, "topic") + "/files"
    tweet_queries.messages(spark, sf001).repartition(6).write.parquet(folder)
    return folder


def repaired(data):
    """A rejected payload's route after its numeric ids stand in, by brute force."""
    obj = helpers.strict_object(data)
    if obj is not None:
        for holder, twin in ((obj, "id"), (obj.get("user"), "id")):
            if isinstance(holder, dict) and not isinstance(holder.get("id_str"), str):
                number = holder.get(twin)
                if type(number) is int and re.fullmatch(r"\d{1,19}", str(number)):
                    holder["id_str"] = str(number)
    return helpers.route_payload(json.dumps(obj) if obj is not None else None)


def test_numbers_that_stand_in_for_ids(spark):
    """Payloads made up for the test."""
    given = ["7", "9999999999999999999", "0", "12345678901234567890", "-5", "1.0", "1e3", "true", '"8"', "null", "[1]"]
    df = spark.createDataFrame([(i, f'{{"id": {x}}}') for i, x in enumerate(given)], "i int, data string")
    found = df.select("i", tweet_fields.digits(tweet_fields.parse_payload(F.col("data")), "id").alias("n")).collect()
    assert [r.n for r in sorted(found)] == [*given[:3], *[None] * 8]
