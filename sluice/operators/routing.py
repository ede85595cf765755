"""Validation and routing of tweet messages.

Every distinct message lands on exactly one route: ``classified`` (the text
contains the job-search phrase), ``general`` (it does not) or ``rejected``
(the payload is not a strict JSON object with the four required string
fields).  The same functions serve batch and streaming inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import times
from sluice.functions import tweet_fields as tf

CLASSIFIED = "classified"
GENERAL = "general"
REJECTED = "rejected"
ROUTES = (CLASSIFIED, GENERAL, REJECTED)

#: Columns of the routed result, one row per distinct message.
ROUTED_COLUMNS = ["message_id", "route", "tweet_id", "tweet_txt", "timestamp",
                  "user_id", "screen_name", "reject_reason"]
#: Columns of the classified and general tables.
TWEET_COLUMNS = ["tweet_id", "tweet_txt", "timestamp", "user_id", "screen_name"]
#: Columns of the rejects table.
REJECT_COLUMNS = ["message_id", "raw", "timestamp", "reject_reason"]


def _delivery_order(digit: Column) -> Column:
    """Pull time, publish time and a last digit as one fixed-width number.

    A ``min_by`` over such a number is a hash aggregate, while a minimum over
    a struct sorts its input.  A missing time counts as 1970.
    """
    pull = F.coalesce(F.unix_micros("pull_time"), F.lit(0)).cast("decimal(18,0)")
    rest = F.coalesce(F.unix_micros("publish_time"), F.lit(0)) * 10 + digit
    return pull * F.lit(Decimal(10**19)) + rest.cast("decimal(19,0)")


def first_arrivals(messages: DataFrame) -> DataFrame:
    """``message_id, publish_time, arrival`` of each message's first delivery.

    Reads no payload.
    """
    return (messages.groupBy("message_id")
            .agg(F.min_by("publish_time", _delivery_order(F.lit(0))).alias("publish_time"),
                 F.min("pull_time").alias("arrival")))


def extract_fields(df: DataFrame, data: str = "data", extra: dict[str, str] | None = None,
                   twins: dict[str, str] | None = None) -> DataFrame:
    """Add ``parsed`` and the four required fields (null unless JSON strings).

    The payload is parsed once and the fields are read once: both steps sit
    inside generators, which stop the optimizer from copying the parse or
    the lookups into every predicate pushed down from later filters.
    ``extra`` maps more output names to JSON paths read the same way.
    ``twins`` maps paths to those of numbers that stand in for missing strings.
    """
    extra, twins = extra or {}, twins or {}
    names = [name for _, name in tf.REQUIRED_FIELDS] + list(extra)
    with_variant = df.select("*", F.explode(F.array(tf.parse_payload(F.col(data)))).alias("_v"))
    v = F.col("_v")
    ok = tf.is_object(F.col(data), v)

    def value(path: str) -> Column:
        found = tf.json_string(v, path)
        return F.coalesce(found, tf.digits(v, twins[path])) if path in twins else found

    record = F.struct(ok.alias("parsed"),
                      *[F.when(ok, value(path)).alias(name) for path, name in tf.REQUIRED_FIELDS],
                      *[F.when(ok, tf.json_string(v, path)).alias(name) for name, path in extra.items()])
    return with_variant.select(*[F.col(c) for c in df.columns],
                               F.inline(F.array(record))).select(*df.columns, "parsed", *names)


def route_messages(first: DataFrame, phrase: str = tf.JOB_PHRASE,
                   extra: dict[str, str] | None = None, twins: dict[str, str] | None = None) -> DataFrame:
    """Route distinct messages.

    Input: ``message_id, publish_time, data`` (plus any other columns, kept).
    Output adds ``route, tweet_id, tweet_txt, timestamp, user_id,
    screen_name, reject_reason``; ``timestamp`` is the publish time truncated
    to the millisecond for every row, and ``raw`` is the payload unchanged.
    Tweet fields are null on rejected rows, ``reject_reason`` on accepted ones.
    ``extra`` adds more string fields (output name to JSON path) from the
    same parse; for ``twins`` see :func:`extract_fields`.
    """
    fields = extract_fields(first, extra=extra, twins=twins)
    names = [name for _, name in tf.REQUIRED_FIELDS]
    reason = tf.reject_reason(F.col("parsed"), [F.col(n) for n in names])
    route = (F.when(reason.isNotNull(), F.lit(REJECTED))
             .when(tf.contains_phrase(F.col("tweet_txt"), phrase), F.lit(CLASSIFIED))
             .otherwise(F.lit(GENERAL)))
    keep = [c for c in first.columns if c not in ("data",)]
    # Rejected rows carry no tweet fields, even those that parsed.
    return fields.select(
        *[F.col(c) for c in keep],
        route.alias("route"),
        *[F.when(reason.isNull(), F.col(n)).alias(n) for n in names],
        times.to_millis_precision("publish_time").alias("timestamp"),
        reason.alias("reject_reason"),
        F.col("data").alias("raw"),
        *[F.col(n) for n in (extra or {})],
    )


#: Columns of a routed distinct message, after its key, ``publish_time`` and ``arrival``.
ROUTED_FIELDS = ["route", "tweet_id", "tweet_txt", "timestamp", "user_id", "screen_name", "reject_reason", "raw"]


def route_archive(messages: DataFrame, phrase: str = tf.JOB_PHRASE,
                  extra: dict[str, str] | None = None, fields: list[str] | None = None,
                  key: Sequence[str] = ("message_id",)) -> DataFrame:
    """Keep each message's first delivery and route it.

    Every delivery is routed where it is read and redeliveries are dropped
    after: the deduplicating shuffle then carries only the routed ``fields``
    a query uses (the raw payload for rejected messages only) instead of
    whole payloads, at the price of one extra parse per redelivery.

    The first delivery is that with the earliest pull time, then publish
    time.  Among exact ties an accepted payload goes before a rejected one,
    then a missing payload before others, then the smaller payload hash.
    ``key`` names the columns that identify a message.
    Output: the key, ``publish_time, arrival`` and the chosen fields
    (default: all routed fields and any ``extra`` fields).
    """
    wanted = list(fields) if fields is not None else ROUTED_FIELDS + list(extra or {})
    keyed = messages.select(*key, "publish_time", "pull_time", "data",
                            F.col("data").isNotNull().alias("_has_data"), F.xxhash64("data").alias("_data_hash"))
    routes = F.array(*[F.lit(r) for r in ROUTES])
    routed = route_messages(keyed, phrase, extra).withColumn("_code", F.array_position(routes, F.col("route")))
    # The event time derives from the publish time, which is carried anyway.
    carried = [c for c in wanted if c not in ("timestamp", "route")]
    if carried:
        values = [F.when(F.col("route") == F.lit(REJECTED), F.col("raw")).alias("raw") if c == "raw" else F.col(c)
                  for c in carried]
        first = F.min(F.struct("pull_time", "publish_time", "_code", "_has_data", "_data_hash", *values))
        out = (routed.groupBy(*key).agg(first.alias("_first"))
               .select(*key, "_first.publish_time", F.col("_first.pull_time").alias("arrival"), "_first._code",
                       *[F.col(f"_first.{c}").alias(c) for c in carried]))
    else:
        order = _delivery_order(F.col("_code"))
        out = routed.groupBy(*key).agg(F.min_by("publish_time", order).alias("publish_time"),
                                       F.min("pull_time").alias("arrival"), F.min_by("_code", order).alias("_code"))
    out = (out.withColumn("route", F.element_at(routes, F.col("_code").cast("int")))
           .withColumn("timestamp", times.to_millis_precision("publish_time")))
    return out.select(*key, "publish_time", "arrival", *wanted)


def routed_rows(routed: DataFrame) -> DataFrame:
    """The routed result in its published column order."""
    return routed.select(*ROUTED_COLUMNS)


def accepted(routed: DataFrame) -> DataFrame:
    """Accepted messages: the classified and general routes."""
    return routed.filter(F.col("route") != F.lit(REJECTED))


def tweets_on_route(routed: DataFrame, route: str) -> DataFrame:
    """The classified or general table: five columns, one row per message."""
    return routed.filter(F.col("route") == F.lit(route)).select(*TWEET_COLUMNS)


def rejects(routed: DataFrame) -> DataFrame:
    """The rejects table: raw payload, message time and first failing reason."""
    return routed.filter(F.col("route") == F.lit(REJECTED)).select(*REJECT_COLUMNS)
