"""Quality rules as a short-circuit cascade of SQL expressions.

The statistics that every caller gets are computed for every document.  The
further rules run one after another until one rejects.  On a sample, each
rule's running time and share of rejections are measured, and the rules with
the most rejections for their cost go first.  The order changes how much work
is done, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import save
from sluice.sources.tables import table_path

#: Documents on which costs and rejections are measured, at most.
SAMPLE_ROWS = 2_000

SPACE = " \t\n\u000b\f\r"
WINDOW = 5

#: Rules over the text, its words (``words``) and the statistics; true rejects.
RULES = {
    "symbols": "n_symbols > 0.5 * n_words",
    "repeated lines": "3 * n_dup_lines > size(split(text, '\\n'))",
    "odd word length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
    "shouting": "length(regexp_replace(text, '\\\\P{Lu}', '')) > length(regexp_replace(text, '\\\\P{Ll}', ''))",
    "few letters": "2 * length(regexp_replace(text, '\\\\P{L}', '')) < word_chars",
    "one word over and over": "n_words >= 50 and 10 * size(array_distinct(words)) < n_words",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once a row and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order: runs of anything but space and U+0009 to U+000D."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that the same text holds twice or more.

    Windows are compared by a 64-bit hash.  Texts without a repeated window,
    which are most, stop after one pass; the others sort their windows once.
    """
    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(s, lambda w, i: (
            (w["h"] == F.get(s, i - 1)["h"]) | (w["h"] == F.get(s, i + 1)["h"]))))
        starts = F.array_sort(F.transform(again, lambda w: w["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    repeated = let(words, lambda w: F.when(F.size(w) > WINDOW, let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(0))).otherwise(0))
    return repeated.cast("long")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``words`` and the statistics that the rules share."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # The generator keeps the split of a text from being copied into every expression.
    rows = docs.select("doc_id", text.alias("text")).select("*", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    return rows.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def rule_order(docs: DataFrame, rules: dict[str, str], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections for their running time first.

    Measured on at most ``rows`` documents that pass the fixed base rule.
    """
    sample = save(with_statistics(docs.limit(rows)), "rules-sample")
    value = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        value[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -value[name])


def apply_rules(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge every document by the base rule and the cascade.

    The result has one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words``,
    ``base_failed`` (under ten words, or over a fifth of them repeated) and
    ``kept``.  Null and empty texts have no words and fail the base rule.
    """
    rules = RULES if rules is None else rules
    rejected = F.when(F.col("base_failed"), True)
    for name in rule_order(docs, rules):
        rejected = rejected.when(F.expr(rules[name]), True)
    judged = with_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return judged.withColumn("kept", ~rejected.otherwise(False)).drop("text", "words")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdicts for all ``documents``."""
    return apply_rules(spark.read.parquet(table_path(base_dir, "documents")))
