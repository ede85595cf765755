"""Comparison helpers: multisets of rows, DuckDB views, strict JSON by brute force."""

from __future__ import annotations

import collections
import datetime as dt
import json

import duckdb

TABLES = ["tweet_messages", "text_files", "text_lines", "tweet_labels", "sink_columns"]


def norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def sql_bag(base_dir: str, sql: str) -> collections.Counter:
    return bag(duck(base_dir).execute(sql).fetchall())


class _Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_no_constants)


def strict_object(text):
    """The payload as a dict when it is one strict JSON object, else None.

    Characters after the complete value are ignored.
    """
    if text is None:
        return None
    try:
        obj, _ = _DECODER.raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def json_string(obj, path):
    for part in path.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj if isinstance(obj, str) else None


PATHS = ("id_str", "text", "user.id_str", "user.screen_name")
PHRASE = "looking for a job in investment banking"


def route_payload(data):
    """``(route, fields, reason)`` of one payload, by brute force."""
    obj = strict_object(data)
    if obj is None:
        return "rejected", [None] * 4, "malformed_json"
    fields = [json_string(obj, p) for p in PATHS]
    for path, value in zip(PATHS, fields):
        if value is None:
            return "rejected", [None] * 4, "bad_field:" + path
    return ("classified" if PHRASE in fields[1] else "general"), fields, None


def millis(t: dt.datetime) -> dt.datetime:
    t = norm(t)
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def payload_hash(data) -> int:
    """The 64-bit payload hash used to break exact arrival ties (XXH64, seed 42, signed)."""
    import xxhash

    if data is None:
        return 42
    v = xxhash.xxh64_intdigest(data.encode("utf-8"), seed=42)
    return v - (1 << 64) if v >= 1 << 63 else v


def first_deliveries(rows):
    """``{message_id: row}`` keeping each message's earliest delivery."""
    first = {}
    for r in rows:
        rank = ("classified", "general", "rejected").index(route_payload(r["data"])[0])
        key = (norm(r["pull_time"]), norm(r["publish_time"]), rank, r["data"] is not None, payload_hash(r["data"]))
        cur = first.get(r["message_id"])
        if cur is None or key < cur[0]:
            first[r["message_id"]] = (key, r)
    return {k: v[1] for k, v in first.items()}


def routed_by_brute_force(base_dir: str) -> collections.Counter:
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{base_dir}/tweet_messages.parquet").to_pylist()
    out = collections.Counter()
    for mid, r in first_deliveries(rows).items():
        route, f, reason = route_payload(r["data"])
        out[(mid, route, f[0], f[1], millis(r["publish_time"]), f[2], f[3], reason)] += 1
    return out
