"""The command line runs jobs and named queries."""

from __future__ import annotations

from sluice.__main__ import find_query, main
from sluice.plans import text_queries, tweet_queries
from sluice.session import run_dir


def test_find_query():
    assert find_query("count_words") is text_queries.count_words


def test_word_count_command(spark, sf001, capsys):
    out = run_dir(spark, "cli") + "/counts"
    assert main(["word-count", "--lines", f"{sf001}/text_lines.parquet", "--output", out]) == 0
    assert "blank lines:" in capsys.readouterr().out
    assert spark.read.text(out).count() == text_queries.count_words(spark, sf001).count()


def test_query_command(spark, sf001, capsys):
    assert main(["query", "top_words", "--tables", sf001, "--limit", "3"]) == 0
    assert "|rank|" in capsys.readouterr().out


def test_counts_over_text_files(spark, capsys):
    work = run_dir(spark, "cli-text")
    spark.createDataFrame([("one two",), ("",), ("two",)], "value string").write.text(f"{work}/files")
    assert main(["word-count", "--text", f"{work}/files/*.txt", "--output", f"{work}/counts"]) == 0
    assert "words: 2  blank lines: 1" in capsys.readouterr().out
    assert main(["windowed-count", "--text", f"{work}/files", "--output", f"{work}/windows"]) == 0
    assert "window-word rows:" in capsys.readouterr().out


def test_routing_commands_share_tables(spark, sf001, capsys):
    work = run_dir(spark, "cli-route")
    archive = spark.read.parquet(f"{sf001}/tweet_messages.parquet")
    archive.write.parquet(f"{work}/topic")
    database = ["--database", "cli_posts"]
    assert main(["route-stream", "--topic", f"{work}/topic", *database, "--folder", f"{work}/tables", "--checkpoint",
                 f"{work}/checkpoint", "--once"]) == 0
    assert f"'deliveries': {archive.count()}" in capsys.readouterr().out
    rows = spark.table("cli_posts.general_tweets").count()
    assert rows == tweet_queries.general_tweets(spark, sf001).count()
    assert main(["route", "--messages", f"{sf001}/tweet_messages.parquet", *database]) == 0
    assert spark.table("cli_posts.general_tweets").count() == rows
    spark.sql("DROP TABLE cli_posts.general_tweets")
    assert main(["route", "--messages", f"{sf001}/tweet_messages.parquet", *database, "--folder", f"{work}/tables"]) == 0
    assert spark.table("cli_posts.general_tweets").count() == rows
    assert main(["replay-rejects", *database]) == 0
    assert spark.table("cli_posts.general_tweets").count() > rows
