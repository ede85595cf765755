"""Time buckets, UTC rendering and repeatable synthetic event times.

Every bucket here is computed from epoch milliseconds, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR
_MICROS_PER_DAY = MS_PER_DAY * 1000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_millis_precision(ts: Column | str) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", _c(ts))


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the Unix epoch."""
    return F.unix_millis(_c(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    """An event time from an epoch-millisecond field (any skew allowed)."""
    return F.timestamp_millis(_c(ms))


def bucket_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` bucket holding ``ts``."""
    ms = epoch_ms(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def bucket_end(start: Column | str, size_ms: int) -> Column:
    """End of a bucket of ``size_ms`` starting at ``start``."""
    return F.timestamp_millis(epoch_ms(start) + F.lit(size_ms))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Built from the epoch day and the microsecond of the day, so it does not
    depend on the session time zone.
    """
    micros = F.unix_micros(_c(ts))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    within = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return (F.to_timestamp_ntz(F.date_from_unix_date(day))
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                 (within / F.lit(1_000_000)).cast("decimal(18,6)")))


def utc_format(ts: Column | str, pattern: str) -> Column:
    """Render an instant in UTC with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


#: ISO-8601 with milliseconds and a literal Z, e.g. 2026-03-02T00:00:07.179Z.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
#: Full UTC key of a window bound, e.g. 20260302T001000.
WINDOW_KEY_FORMAT = "yyyyMMdd'T'HHmmss"


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 UTC text of an instant, truncated to milliseconds."""
    return utc_format(to_millis_precision(ts), ISO_MILLIS_UTC)


def window_label(prefix: str, start: Column | str, end: Column | str) -> Column:
    """Display label ``prefix-HH:mm-HH:mm`` of a window.  Not unique across days."""
    return F.concat_ws("-", F.lit(prefix), utc_format(start, "HH:mm"), utc_format(end, "HH:mm"))


def window_key(start: Column | str, end: Column | str) -> Column:
    """Unique key ``yyyyMMddTHHmmss-yyyyMMddTHHmmss`` of a window, in UTC."""
    return F.concat_ws("-", utc_format(start, WINDOW_KEY_FORMAT), utc_format(end, WINDOW_KEY_FORMAT))


#: 2026-03-02T00:00Z, the default lower bound of synthetic line times.
DEFAULT_MIN_MS = 1772409600000
#: Default spread of synthetic line times: one hour.
DEFAULT_SPAN_MS = MS_PER_HOUR


def spread_timestamp(key_cols: list[Column | str], min_ms: int = DEFAULT_MIN_MS,
                     max_ms: int | None = None) -> Column:
    """A repeatable event time in ``[min_ms, max_ms)`` derived from a row key.

    ``h`` is the first 15 hex digits of the lower-case MD5 of the key parts
    joined by ``:``; the time is ``min_ms + h mod (max_ms - min_ms)``.  The
    same key always gets the same time, so task retries agree.
    """
    if max_ms is None:
        max_ms = min_ms + DEFAULT_SPAN_MS
    if max_ms <= min_ms:
        raise ValueError("max_ms must be greater than min_ms")
    key = F.concat_ws(":", *[_c(k).cast("string") for k in key_cols])
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
    return F.timestamp_millis(F.lit(min_ms) + F.pmod(h, F.lit(max_ms - min_ms)))
