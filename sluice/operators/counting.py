"""Word counts, their text form, regex filters, counters and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import tokens

#: Default whole-word filter: either of two words, as an alternation.
DEFAULT_FILTER_PATTERN = "Flourish|stomach"


def count_per_element(df: DataFrame, column: str) -> DataFrame:
    """Exact occurrences of each distinct value of ``column`` (``column, count``)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def count_words(df: DataFrame, text: str = "line", keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct word, optionally per group of ``keys``.

    Tokenise, then one hash aggregate: partial counts per input partition,
    a shuffle on ``(keys, word)``, final counts.  Common words are combined
    before the shuffle, so a hot word costs one row per partition.
    """
    exploded = tokens.explode_words(df, text, keep=list(keys))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Add ``value``: ``word: count``, the text form of a word count."""
    return counts.withColumn(
        "value", F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")))


def filter_words(counts: DataFrame, pattern: str) -> DataFrame:
    """Counts whose whole word matches ``pattern`` (applied after counting)."""
    return counts.filter(tokens.full_match("word", pattern))


def match_counters(counts: DataFrame, pattern: str) -> DataFrame:
    """One row: distinct words that do and do not fully match ``pattern``."""
    matched = tokens.full_match("word", pattern)
    return counts.agg(F.count_if(matched).alias("matched_words"),
                      F.count_if(~matched).alias("unmatched_words"))


def line_counters(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: number of lines and of blank lines (only U+0000..U+0020)."""
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(tokens.is_blank(line)).alias("empty_lines"))


def observe_line_counters(lines: DataFrame, name: str = "word_count_metrics",
                          line: str = "line"):
    """Attach the blank-line counter to a plan as an observed metric.

    Returns ``(df, observation)``; the counter is filled in when an action
    on ``df`` completes, without a second pass over the data.
    """
    from pyspark.sql import Observation
    obs = Observation(name)
    observed = lines.observe(obs, F.count_if(tokens.is_blank(line)).alias("emptyLines"))
    return observed, obs


def _rank_order(by: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def top_k(df: DataFrame, k: int, order: list[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a unique ``rank`` from 1.

    Planned as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; only the final ``k`` rows are numbered.
    """
    best = df.orderBy(*_rank_order(order)).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*_rank_order(order))).alias("rank"), "*")


def top_k_per_group(df: DataFrame, group: list[str], k: int,
                    order: list[Column | str]) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a unique ``rank``.

    A rank filter over a window lets the optimizer keep only ``k`` rows per
    group in each partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*_rank_order(order))
    return (df.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def word_rank_order() -> list[Column]:
    """Count descending, then word ascending by code point."""
    return [F.col("count").desc(), F.col("word").asc()]


def keywords(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most telling words of each group, from word counts per group.

    A word scores its count in the group times ``ln(all groups / groups with
    the word)``, so words that every group holds score nothing and are left
    out.  Ties in six decimals go by the word.  Adds ``groups, score, rank``.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("groups"))
    total = counts.select(F.count_distinct(group)).first()[0]
    scored = (counts.join(spread.filter(F.col("groups") < total), "word")
              .withColumn("score", F.col("count") * F.log(F.lit(total) / F.col("groups"))))
    return top_k_per_group(scored, [group], k, [F.round("score", 6).desc(), F.col("word").asc()])
