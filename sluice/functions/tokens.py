"""Word tokens, blank lines and whole-word regular expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a maximal run of characters of Unicode general category L.
#: Digits, apostrophes, underscores, combining marks, punctuation and every
#: kind of space separate words; case is kept and nothing is normalised.
WORD_PATTERN = r"\p{L}+"

#: A blank line holds only characters U+0000 to U+0020 (the characters a
#: Java-style trim removes), so U+00A0 and other non-ASCII spaces are text.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; empty for null or no letters."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def explode_words(df: DataFrame, text: str, keep: list[str] | tuple[str, ...] = (),
                  with_position: bool = False) -> DataFrame:
    """One row per word occurrence, carrying the ``keep`` columns along."""
    keep_cols = [F.col(c) for c in keep]
    if with_position:
        return df.select(*keep_cols, F.posexplode(words(text)).alias("position", "word"))
    return df.select(*keep_cols, F.explode(words(text)).alias("word"))


def is_blank(line: Column | str) -> Column:
    """True for lines made only of characters U+0000 to U+0020 (empty included)."""
    col = F.col(line) if isinstance(line, str) else line
    return col.rlike(BLANK_PATTERN)


def full_match(value: Column | str, pattern: str) -> Column:
    """True when the whole of ``value`` matches ``pattern``.

    The pattern is wrapped in a non-capturing group between absolute anchors,
    so an alternation cannot escape the anchors and a trailing newline is not
    accepted.
    """
    col = F.col(value) if isinstance(value, str) else value
    return col.rlike(r"\A(?:" + pattern + r")\z")
