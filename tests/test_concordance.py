"""Words in context, over files that several tasks share."""

from __future__ import annotations

import random

import pytest

from sluice.operators.concordance import concordance


@pytest.mark.parametrize("section", [1, 3, 1000])
def test_context_crosses_lines_and_sections(spark, section):
    rng = random.Random(5)
    rows = [(f, n, 100 * f + n, " ".join(rng.choice("abcx") for _ in range(rng.choice([0, 0, 1, 2, 9]))))
            for f in range(3) for n in range(40)]
    want = set()
    for file in range(3):
        words = [(n, i, w) for f, n, _, line in rows if f == file for i, w in enumerate(line.split())]
        for at, (n, i, word) in enumerate(words):
            if word == "x":
                before, after = words[max(at - 4, 0):at], words[at + 1:at + 5]
                want.add((file, n, 100 * file + n, i, " ".join(w for *_, w in before), "x",
                          " ".join(w for *_, w in after)))
    lines = spark.createDataFrame(rows, "file_id long, line_no int, line_id long, line string")
    got = [tuple(r) for r in concordance(lines, "x", 4, section).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_lines(spark):
    lines = spark.createDataFrame([(1, 0, 0, None)], "file_id long, line_no int, line_id long, line string")
    assert concordance(lines, "x", 4).collect() == []
