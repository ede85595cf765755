"""Queries compared with the DuckDB SQL that states their results, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from sluice.plans import label_queries, sink_queries, text_queries, tweet_queries
from tests import helpers

PAIRS = [
    (text_queries.count_words, text_queries.COUNT_WORDS_SQL),
    (text_queries.line_tokens, text_queries.LINE_TOKENS_SQL),
    (text_queries.empty_line_count, text_queries.EMPTY_LINE_COUNT_SQL),
    (text_queries.filter_match_counters, text_queries.FILTER_MATCH_COUNTERS_SQL),
    (text_queries.regex_word_filter, text_queries.REGEX_WORD_FILTER_SQL),
    (text_queries.top_words, text_queries.TOP_WORDS_SQL),
    (text_queries.word_counts_by_file, text_queries.WORD_COUNTS_BY_FILE_SQL),
    (text_queries.text_scan_glob, text_queries.TEXT_SCAN_GLOB_SQL),
    (text_queries.glob_word_counts, text_queries.GLOB_WORD_COUNTS_SQL),
    (text_queries.line_timestamps, text_queries.LINE_TIMESTAMPS_SQL),
    (text_queries.window_labels, text_queries.WINDOW_LABELS_SQL),
    (text_queries.word_count_job, text_queries.WORD_COUNT_JOB_SQL),
    (text_queries.filtered_count_job, text_queries.FILTERED_COUNT_JOB_SQL),
    (text_queries.windowed_count_job, text_queries.WINDOWED_COUNT_JOB_SQL),
    (text_queries.file_keywords, text_queries.FILE_KEYWORDS_SQL),
    (text_queries.keyword_concordance, text_queries.KEYWORD_CONCORDANCE_SQL),
    (text_queries.expected_counts_check, text_queries.EXPECTED_COUNTS_CHECK_SQL),
    (tweet_queries.arrival_rate_per_minute, tweet_queries.ARRIVAL_RATE_PER_MINUTE_SQL),
    (tweet_queries.duplicate_deliveries, tweet_queries.DUPLICATE_DELIVERIES_SQL),
    (label_queries.label_majority, label_queries.LABEL_MAJORITY_SQL),
    (sink_queries.sink_schema_check, sink_queries.SINK_SCHEMA_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_dir, which, query, sql):
    base = f"{data_dir}/{which}"
    assert helpers.bag(query(spark, base).collect()) == helpers.sql_bag(base, sql)
