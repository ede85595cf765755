"""Words in context: where given words occur, and which words stand around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import tokens

#: Lines of a file that one task reads in order; longer files are split.
SECTION = 10_000


def _first(words: Column, n: int) -> Column:
    return F.slice(words, 1, n)


def _last(words: Column, n: int) -> Column:
    return F.when(F.size(words) > n, F.slice(words, -n, n)).otherwise(words)


def concordance(lines: DataFrame, pattern: str, width: int, section: int = SECTION) -> DataFrame:
    """Each occurrence of a word that ``pattern`` matches as a whole, with ``width`` words on either side.

    ``lines`` has ``file_id, line_no, line_id, line``.  A file's words follow
    each other by ``line_no``, ``line_id`` and place in the line, so the words
    around an occurrence can come from other lines, but not from other files.
    ``position`` numbers the words of a line from 0.

    Only the words at the ends of a line leave its task.  Files are read in
    sections of ``section`` line numbers, which then lend each other the words
    at their ends, so that a single huge file is spread over many tasks.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    words = F.col("words")
    around = F.transform(words, lambda word, i: F.struct(
        i.alias("position"), word.alias("word"),
        F.slice(words, F.greatest(i - width, F.lit(0)) + 1, F.least(i, F.lit(width))).alias("before"),
        F.slice(words, i + 2, F.lit(width)).alias("after")))
    # Lines without words are left out, so ``width`` lines always hold enough words.
    ends = (lines.select("file_id", "line_no", "line_id", F.floor(F.col("line_no") / section).alias("section"),
                         F.explode(F.array(tokens.words("line"))).alias("words"))
            .filter(F.size("words") > 0)
            .select("file_id", "section", "line_no", "line_id", _first(words, width).alias("head"),
                    _last(words, width).alias("tail"),
                    F.filter(around, lambda found: tokens.full_match(found["word"], pattern)).alias("found")))

    def lent(group: list[str], order: list[str]) -> list[Column]:
        """The words before and after each row within its group."""
        rows = Window.partitionBy(*group).orderBy(*order)
        return [_last(F.flatten(F.collect_list("tail").over(rows.rowsBetween(-width, -1))), width),
                _first(F.flatten(F.collect_list("head").over(rows.rowsBetween(1, width))), width)]

    earlier, later = lent(["file_id", "section"], ["line_no", "line_id"])
    placed = ends.withColumns({"earlier": earlier, "later": later})
    place = F.struct("line_no", "line_id")
    sections = placed.groupBy("file_id", "section").agg(
        F.min_by(_first(F.concat("head", "later"), width), place).alias("head"),
        F.max_by(_last(F.concat("earlier", "tail"), width), place).alias("tail"))
    before, after = lent(["file_id"], ["section"])
    sections = sections.select("file_id", "section", before.alias("sections_before"), after.alias("sections_after"))

    found = placed.filter(F.size("found") > 0).join(sections, ["file_id", "section"])
    return found.select("*", F.inline("found")).select(
        "file_id", "line_no", "line_id", "position",
        F.array_join(_last(F.concat("sections_before", "earlier", "before"), width), " ").alias("before"), "word",
        F.array_join(_first(F.concat("after", "later", "sections_after"), width), " ").alias("after"))
