"""Tokens, blank lines, whole-word patterns and text scans."""

from __future__ import annotations

import os
import tempfile


from sluice.functions import tokens
from sluice.operators import counting
from sluice.sources import text


def _words(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r.word for r in tokens.explode_words(df, "line").collect()]


def test_tokenizer_cases(spark):
    assert _words(spark, ["\tNorth-by   northwest\r"]) == ["North", "by", "northwest"]
    assert _words(spark, ["  \t  "]) == []
    assert sorted(_words(spark, ["tea;", "-- milk", "7 cups"])) == ["cups", "milk", "tea"]


def test_tokens_split_on_non_letters(spark):
    assert _words(spark, ["don't"]) == ["don", "t"]
    assert _words(spark, ["a1b_c"]) == ["a", "b", "c"]
    assert _words(spark, ["Élan straße"]) == ["Élan", "straße"]
    assert _words(spark, ["日本語 x"]) == ["日本語", "x"]
    assert _words(spark, ["éa"]) == ["e", "a"]
    assert _words(spark, [None, "", "123 ?!"]) == []


def test_token_positions(spark):
    df = spark.createDataFrame([(7, "Hi, you two")], "line_id long, line string")
    rows = tokens.explode_words(df, "line", keep=["line_id"], with_position=True).collect()
    assert [(r.line_id, r.position, r.word) for r in rows] == [(7, 0, "Hi"), (7, 1, "you"), (7, 2, "two")]


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), (" ",), (" \t\r",), (" ",), ("x",)], "line string")
    got = [r.b for r in df.select(tokens.is_blank("line").alias("b")).collect()]
    assert got == [True, True, True, False, False]


def test_full_match_is_anchored(spark):
    df = spark.createDataFrame([("Flourish",), ("Flourishing",), ("Flourish\n",), ("stomach",),
                                ("there",), ("the",), ("The",)], "w string")
    a = {r.w for r in df.filter(tokens.full_match("w", "Flourish|stomach")).collect()}
    assert a == {"Flourish", "stomach"}
    b = {r.w for r in df.filter(tokens.full_match("w", "the|de[rs]?")).collect()}
    assert b == {"the"}


def test_count_and_format(spark):
    lines = ["one fish", "two fish", "", "no fish, one boat"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.value for r in counting.format_counts(counting.count_words(df, "line")).collect()}
    assert got == {"one: 2", "fish: 3", "two: 1", "no: 1", "boat: 1"}
    assert counting.line_counters(df).collect()[0].asDict() == {"lines": 4, "empty_lines": 1}


def test_glob_translation():
    import re

    rx = text.glob_to_regex("landing/*/2026-03-0[2-4]/*.txt").replace(r"\A", "^").replace(r"\z", "$")
    assert re.match(rx, "landing/notes/2026-03-02/p_1.txt")
    assert not re.match(rx, "landing/notes/2026-03-05/p_1.txt")
    assert not re.match(rx, "landing/a/b/2026-03-02/p_1.txt")
    assert not re.match(rx, "landing/notes/2026-03-02/p_1.TXT")
    assert not re.match(rx, "xlanding/notes/2026-03-02/p_1.txt")


def test_text_scan_keeps_blank_lines_and_all_line_ends(spark):
    folder = tempfile.mkdtemp(prefix="sluice-text-")
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"one\ntwo\r\nthree\rfour\n\n \nlast")
    got = [r.line for r in text.read_lines(spark, os.path.join(folder, "*.txt")).collect()]
    assert got == ["one", "two", "three", "four", "", " ", "last"]


def test_lines_by_glob_keeps_repeated_paths(spark):
    files = spark.createDataFrame([(1, "landing/a/2026-03-02/x.txt"), (2, "landing/a/2026-03-02/x.txt"),
                                   (3, "landing/a/2026-03-02/x.TXT")], "file_id long, path string")
    lines = spark.createDataFrame([(1, 0, "a"), (2, 0, ""), (3, 0, "c")], "file_id long, line_no int, line string")
    got = sorted(tuple(r) for r in text.lines_by_glob(files, lines, "landing/*/2026-03-0[2-4]/*.txt").collect())
    assert got == [("landing/a/2026-03-02/x.txt", 1, 0, "a"), ("landing/a/2026-03-02/x.txt", 2, 0, "")]
