"""The word-count jobs: written output, counters and assertions."""

from __future__ import annotations

import tempfile

import pytest

from sluice.operators import counting, quality


def _lines(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no int, line string")


def test_multiset_diff_counts_copies(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "word string, count bigint")
    b = spark.createDataFrame([("x", 1), ("z", 2), ("y", None)], "word string, count bigint")
    got = sorted(tuple(r) for r in quality.multiset_diff(a, b, "missing", "unexpected").collect())
    assert got == [("missing", "x", 1), ("unexpected", "z", 2)]


def test_keywords_leave_out_words_of_every_group(spark):
    counts = spark.createDataFrame([(1, "the", 9), (2, "the", 5), (1, "ant", 2), (1, "bee", 2), (2, "cat", 1)],
                                   "file_id long, word string, count long")
    got = [(r.file_id, r["rank"], r.word, r.groups) for r in counting.keywords(counts, "file_id", 2).collect()]
    assert sorted(got) == [(1, 1, "ant", 1), (1, 2, "bee", 1), (2, 1, "cat", 1)]
