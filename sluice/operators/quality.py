"""Checks on results: multiset differences and expected-count assertions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ResultMismatch(AssertionError):
    """Raised when a job's result differs from what the caller expected."""


def multiset_diff(left: DataFrame, right: DataFrame, left_side: str, right_side: str) -> DataFrame:
    """Rows of one side beyond their copies on the other, tagged with ``side``.

    One output row per surplus copy; nulls compare equal.  Copies count +1 on
    one side and -1 on the other and are summed per distinct row, so each side
    is computed once and both meet in one shuffle.  An empty result means the
    two are equal as multisets.
    """
    cols = left.columns
    signed = left.withColumn("_copies", F.lit(1)).unionAll(right.select(*cols, F.lit(-1)))
    surplus = signed.groupBy(*cols).agg(F.sum("_copies").alias("_copies")).filter("_copies <> 0")
    return (surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_copies"))))
            .select(F.when(F.col("_copies") > 0, left_side).otherwise(right_side).alias("side"), *cols))


def expected_diff(result: DataFrame, expected: DataFrame) -> DataFrame:
    """``missing`` rows of ``expected`` and ``unexpected`` rows of ``result``."""
    return multiset_diff(expected, result, "missing", "unexpected")


def assert_empty(diff: DataFrame, what: str = "result") -> None:
    """Fail unless ``diff`` has no rows (reads at most a few rows)."""
    sample = diff.limit(5).collect()
    if sample:
        raise ResultMismatch(f"{what} differs from the expected rows, e.g. {sample}")
