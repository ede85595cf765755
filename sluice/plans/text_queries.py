"""Named queries over the text corpus (``text_files`` and ``text_lines``).

Each ``*_SQL`` constant states, in DuckDB SQL over the same tables, what the
query beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import times, tokens
from sluice.operators import concordance, counting, quality, sketches, windows
from sluice.plans import jobs
from sluice.session import ensure_checkpoint_dir, run_dir
from sluice.sources import text
from sluice.sources.tables import read_table

#: Default whole-word pattern of the regex word filter.
REGEX_FILTER_PATTERN = "the|de[rs]?"
#: Default path glob of the text scan.
DEFAULT_GLOB = "landing/*/2026-03-0[2-4]/*.txt"
#: Default prefix of window display labels.
WINDOW_LABEL_PREFIX = "counts"
#: Expected rows of the filtered count check when none are given: the two
#: words of the default pattern, Flourish three times and stomach once.
DEFAULT_EXPECTED_COUNTS = [("Flourish", 3), ("stomach", 1)]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


# -- word counts ------------------------------------------------------------

COUNT_WORDS_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
"""


def count_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return counting.count_words(_lines(spark, base_dir), "line")


LINE_TOKENS_SQL = r"""
SELECT line_id, (generate_subscripts(w, 1) - 1)::INTEGER AS position, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(line, '\p{L}+') AS w FROM text_lines)
"""


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence with its line and position in the line."""
    out = tokens.explode_words(_lines(spark, base_dir), "line", keep=["line_id"], with_position=True)
    return out.select("line_id", F.col("position").cast("int"), "word")


EMPTY_LINE_COUNT_SQL = r"""
SELECT count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[\x00-\x20]*'))::BIGINT AS empty_lines
FROM text_lines
"""


def empty_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and blank lines, blank meaning only characters U+0000..U+0020."""
    return counting.line_counters(_lines(spark, base_dir))


FILTER_MATCH_COUNTERS_SQL = r"""
WITH c AS (
  SELECT word FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
  GROUP BY word)
SELECT count(*) FILTER (WHERE regexp_full_match(word, 'Flourish|stomach'))::BIGINT AS matched_words,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'Flourish|stomach'))::BIGINT AS unmatched_words
FROM c
"""


def filter_match_counters(spark: SparkSession, base_dir: str,
                          pattern: str = counting.DEFAULT_FILTER_PATTERN) -> DataFrame:
    """Distinct words that do and do not fully match the filter pattern."""
    return counting.match_counters(count_words(spark, base_dir), pattern)


REGEX_WORD_FILTER_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
HAVING regexp_full_match(word, 'the|de[rs]?')
"""


def regex_word_filter(spark: SparkSession, base_dir: str,
                      pattern: str = REGEX_FILTER_PATTERN) -> DataFrame:
    """Word counts whose whole word matches ``pattern``."""
    return counting.filter_words(count_words(spark, base_dir), pattern)


TOP_WORDS_SQL = r"""
WITH c AS (
  SELECT word, count(*)::BIGINT AS count
  FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
  GROUP BY word)
SELECT rank, word, count FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count FROM c)
WHERE rank <= 100
"""


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word."""
    ranked = counting.top_k(count_words(spark, base_dir), k, counting.word_rank_order())
    return ranked.select(F.col("rank").cast("int"), "word", "count")


WORD_COUNTS_BY_FILE_SQL = r"""
SELECT w.file_id, f.path, w.word, count(*)::BIGINT AS count
FROM (SELECT file_id, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines) w
LEFT JOIN text_files f ON f.file_id = w.file_id
GROUP BY w.file_id, f.path, w.word
"""


def word_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per file, with the file's path.

    The per-file counts are aggregated first; the file catalogue, one row
    per file, is then joined on ``file_id`` (broadcast by Spark when its
    measured size allows).
    """
    counts = counting.count_words(_lines(spark, base_dir), "line", keys=["file_id"])
    files = read_table(spark, base_dir, "text_files").select("file_id", "path")
    return counts.join(files, "file_id", "left").select("file_id", "path", "word", "count")


TEXT_SCAN_GLOB_SQL = r"""
SELECT f.path, l.file_id, l.line_no, l.line
FROM text_lines l JOIN text_files f ON f.file_id = l.file_id
WHERE regexp_full_match(f.path, 'landing/[^/]*/2026-03-0[2-4]/[^/]*\.txt')
"""


def text_scan_glob(spark: SparkSession, base_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Lines of the catalogued files whose path matches ``glob``."""
    return text.lines_by_glob(read_table(spark, base_dir, "text_files"), _lines(spark, base_dir), glob)


GLOB_WORD_COUNTS_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(l.line, '\p{L}+')) AS word
      FROM text_lines l JOIN text_files f ON f.file_id = l.file_id
      WHERE regexp_full_match(f.path, 'landing/[^/]*/2026-03-0[2-4]/[^/]*\.txt'))
GROUP BY word
"""


def glob_word_counts(spark: SparkSession, base_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Word counts over the lines of the files whose path matches ``glob``.

    The word-count job's usual input is a path glob; this applies the glob
    to the file catalogue and counts the selected lines.
    """
    return counting.count_words(text_scan_glob(spark, base_dir, glob), "line")


# -- timed lines and windows -------------------------------------------------

_LINE_MS_SQL = ("(1772409600000 + ('0x' || substr(md5(file_id::VARCHAR || ':' || line_no::VARCHAR), 1, 15))"
                "::BIGINT % 3600000)")

LINE_TIMESTAMPS_SQL = f"""
SELECT line_id, epoch_ms({_LINE_MS_SQL}) AS ts FROM text_lines
"""


def line_timestamps(spark: SparkSession, base_dir: str, min_ms: int = times.DEFAULT_MIN_MS,
                    max_ms: int | None = None) -> DataFrame:
    """A repeatable event time per line, spread over one hour from ``min_ms``."""
    timed = jobs.timed_lines(_lines(spark, base_dir), ["file_id", "line_no"], min_ms, max_ms)
    return timed.select("line_id", "ts")


WINDOW_LABELS_SQL = f"""
WITH t AS (SELECT {_LINE_MS_SQL} // 600000 * 600000 AS ws FROM text_lines)
SELECT epoch_ms(ws) AS window_start,
       'counts-' || strftime(epoch_ms(ws), '%H:%M') || '-' || strftime(epoch_ms(ws + 600000), '%H:%M') AS label,
       strftime(epoch_ms(ws), '%Y%m%dT%H%M%S') || '-' || strftime(epoch_ms(ws + 600000), '%Y%m%dT%H%M%S')
         AS window_key,
       count(*)::BIGINT AS lines
FROM t GROUP BY ws
"""


def window_labels(spark: SparkSession, base_dir: str, prefix: str = WINDOW_LABEL_PREFIX) -> DataFrame:
    """Each ten-minute window of the timed lines: display label, unique key, lines."""
    timed = jobs.timed_lines(_lines(spark, base_dir), ["file_id", "line_no"])
    per_window = (windows.assign_window(timed, "ts", windows.WORD_WINDOW_MS)
                  .groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("lines")))
    return per_window.select("window_start",
                             times.window_label(prefix, "window_start", "window_end").alias("label"),
                             times.window_key("window_start", "window_end").alias("window_key"),
                             "lines")


FILE_KEYWORDS_SQL = r"""
WITH c AS (
  SELECT file_id, word, count(*)::BIGINT AS count
  FROM (SELECT file_id, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
  GROUP BY file_id, word),
f AS (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word),
s AS (
  SELECT file_id, word, count, files, count * ln((SELECT count(DISTINCT file_id) FROM c) / files) AS score
  FROM c JOIN f USING (word) WHERE files < (SELECT count(DISTINCT file_id) FROM c))
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word))::INTEGER AS rank,
       word, count, files, score
FROM s QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: frequent in it, in few others."""
    ensure_checkpoint_dir(spark)
    counts = counting.count_words(_lines(spark, base_dir), "line", ["file_id"]).checkpoint()
    return counting.keywords(counts, "file_id", k).select(
        "file_id", "rank", "word", "count", F.col("groups").alias("files"), "score")


KEYWORD_CONCORDANCE_SQL = r"""
WITH w AS (
  SELECT file_id, line_no, line_id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS word
  FROM (SELECT *, regexp_extract_all(line, '\p{L}+') AS words FROM text_lines)),
c AS (
  SELECT file_id, line_no, line_id, position,
         coalesce(string_agg(word, ' ') OVER (f ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS before, word,
         coalesce(string_agg(word, ' ') OVER (f ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS after
  FROM w WINDOW f AS (PARTITION BY file_id ORDER BY line_no, line_id, position))
SELECT * FROM c WHERE regexp_full_match(word, 'Flourish|stomach')
"""


def keyword_concordance(spark: SparkSession, base_dir: str, pattern: str = counting.DEFAULT_FILTER_PATTERN,
                        width: int = 5) -> DataFrame:
    """Every place where the filter's words occur, with the ``width`` words before and after."""
    return concordance.concordance(_lines(spark, base_dir), pattern, width)


# -- jobs ----------------------------------------------------------------------

WORD_COUNT_JOB_SQL = r"""
SELECT word, count(*)::BIGINT AS count, word || ': ' || count(*)::VARCHAR AS value
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
"""


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the word-count job over all lines; return what it wrote."""
    return jobs.word_count_job(_lines(spark, base_dir), run_dir(spark, "word-count") + "/counts").counts


FILTERED_COUNT_JOB_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
HAVING regexp_full_match(word, 'Flourish|stomach')
"""


def filtered_count_job(spark: SparkSession, base_dir: str,
                       pattern: str = counting.DEFAULT_FILTER_PATTERN,
                       expected: DataFrame | None = None) -> DataFrame:
    """Run the filtered count job; it fails if ``expected`` is given and differs."""
    return jobs.filtered_count_job(_lines(spark, base_dir), pattern, expected).counts


WINDOWED_COUNT_JOB_SQL = f"""
WITH t AS (
  SELECT {_LINE_MS_SQL} // 600000 * 600000 AS ws, unnest(regexp_extract_all(line, '\\p{{L}}+')) AS word
  FROM text_lines)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 600000) AS window_end, word, count(*)::BIGINT AS count
FROM t GROUP BY ws, word
"""


def windowed_count_job(spark: SparkSession, base_dir: str, num_shards: int | None = None) -> DataFrame:
    """Run the windowed count job; return the counts read back from its folders."""
    return jobs.windowed_count_job(_lines(spark, base_dir), run_dir(spark, "windowed-count") + "/windows",
                                   ["file_id", "line_no"], num_shards=num_shards)


EXPECTED_COUNTS_CHECK_SQL = r"""
WITH r AS (
  SELECT word, count(*)::BIGINT AS count
  FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
  GROUP BY word HAVING regexp_full_match(word, 'Flourish|stomach')),
e AS (SELECT * FROM (VALUES ('Flourish', 3::BIGINT), ('stomach', 1::BIGINT)) v(word, count))
SELECT 'missing' AS side, word, count FROM (SELECT word, count FROM e EXCEPT ALL SELECT word, count FROM r)
UNION ALL
SELECT 'unexpected' AS side, word, count FROM (SELECT word, count FROM r EXCEPT ALL SELECT word, count FROM e)
"""


def expected_counts_check(spark: SparkSession, base_dir: str,
                          pattern: str = counting.DEFAULT_FILTER_PATTERN,
                          expected: DataFrame | None = None) -> DataFrame:
    """Differences between the filtered counts and the expected rows.

    Without ``expected`` the default rows (Flourish 3, stomach 1) are used.  The
    result is the report; :func:`sluice.plans.jobs.filtered_count_job` with
    ``expected`` and ``report`` writes it and then fails if it holds any row.
    """
    if expected is None:
        expected = spark.createDataFrame(DEFAULT_EXPECTED_COUNTS, "word string, count bigint")
    result = jobs.filtered_count_job(_lines(spark, base_dir), pattern).counts
    return quality.expected_diff(result, expected)


def corpus_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence in the corpus."""
    return tokens.explode_words(_lines(spark, base_dir), "line")


def corpus_distinct_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus token total and distinct-word estimate."""
    words = corpus_words(spark, base_dir)
    return words.agg(F.lit("corpus").alias("source"), F.count(F.lit(1)).alias("tokens"),
                     sketches.distinct_estimate("word").cast("bigint").alias("distinct_estimate"))
