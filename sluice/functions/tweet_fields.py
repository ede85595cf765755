"""Strict extraction of the required tweet fields from a JSON payload.

A payload is accepted only when it is one strict JSON object (RFC 8259:
duplicate keys, single quotes, bare keys and trailing commas are invalid;
characters after the complete object are ignored) and the values at the
required paths are JSON strings.  Numbers, objects, arrays and JSON null are
*not* turned into strings, unlike a schema-driven ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The job-search phrase that routes a tweet to the classified table.
#: Literal, case-sensitive, no word boundaries.
JOB_PHRASE = "looking for a job in investment banking"

#: Required fields, in the order they are checked, with their output names.
REQUIRED_FIELDS = (
    ("id_str", "tweet_id"),
    ("text", "tweet_txt"),
    ("user.id_str", "user_id"),
    ("user.screen_name", "screen_name"),
)

#: Numbers that say the same as a required text id.
NUMERIC_TWINS = {"id_str": "id", "user.id_str": "user.id"}

MALFORMED = "malformed_json"
BAD_FIELD_PREFIX = "bad_field:"

# JSON white space before the opening brace of an object.
_OBJECT_START = r"\A[ \t\n\r]*\{"


def parse_payload(data: Column) -> Column:
    """Variant of a strictly valid JSON payload, else null."""
    return F.try_parse_json(data)


def is_object(data: Column, variant: Column) -> Column:
    """True when the payload parsed and its top-level value is an object."""
    return variant.isNotNull() & data.rlike(_OBJECT_START)


def json_string(variant: Column, path: str) -> Column:
    """The unescaped string at ``path``, or null unless it is a JSON string."""
    json_path = "$." + path
    sub = F.try_variant_get(variant, json_path, "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("STRING"),
                  F.try_variant_get(variant, json_path, "string"))


def digits(variant: Column, path: str) -> Column:
    """The number at ``path`` as written, or null unless it is 1 to 19 digits and nothing else.

    Numbers beyond 64 bits are decimals in a variant; shorter decimals had a fraction.
    """
    sub = F.try_variant_get(variant, "$." + path, "variant")
    text = F.try_variant_get(variant, "$." + path, "string")
    return F.when(F.schema_of_variant(sub).isin("BIGINT", "DECIMAL(19,0)") & text.rlike("^[0-9]{1,19}$"), text)


def reject_reason(object_ok: Column, fields: list[Column]) -> Column:
    """``malformed_json`` or ``bad_field:<first failing path>``; null if accepted."""
    expr = F.when(~object_ok, F.lit(MALFORMED))
    for (path, _), value in zip(REQUIRED_FIELDS, fields):
        expr = expr.when(value.isNull(), F.lit(BAD_FIELD_PREFIX + path))
    return expr


def contains_phrase(text: Column, phrase: str = JOB_PHRASE) -> Column:
    """Literal, case-sensitive substring test."""
    return text.contains(phrase)


#: Top-level keys of the notices that a stream sends between tweets.
NOTICE_KINDS = ["delete", "scrub_geo", "limit", "status_withheld", "user_withheld", "disconnect", "warning"]


def notice_kind(variant: Column) -> Column:
    """The kind of a stream notice, else null.

    A notice is an object without ``id_str`` whose only top-level key is one
    of :data:`NOTICE_KINDS`; a tweet that lost its other fields isn't one.
    """
    keys = F.map_keys(F.try_variant_get(variant, "$", "map<string,variant>"))
    kind = F.when(F.size(keys) == 1, F.try_element_at(keys, F.lit(1)))
    return F.when(kind.isin(NOTICE_KINDS), kind)
