"""Frequent words and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation used for distinct-count estimates.
DISTINCT_RSD = 0.01


def heavy_hitters(words: DataFrame, phi: float) -> DataFrame:
    """Words that make up at least the share ``phi`` of all words, with their counts.

    Input: one row per word occurrence.  Counts are exact; occurrences are
    added up before the one shuffle, and the total is taken from the counts.
    """
    if not 0 < phi < 1:
        raise ValueError("phi must be in (0, 1)")
    counts = words.groupBy("word").agg(F.count("*").alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.filter(F.col("count_estimate") >= phi * total)


def distinct_estimate(col: str, rsd: float = DISTINCT_RSD):
    """HyperLogLog++ estimate of the number of distinct values of ``col``."""
    return F.approx_count_distinct(col, rsd)
