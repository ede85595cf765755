"""Named queries that write tables: appends, field-map tables, schema guards.

Each run writes into a new database whose location is a fresh folder under
the session's shared folder, so runs never see each other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import routing
from sluice.plans import tweet_queries
from sluice.session import ensure_checkpoint_dir
from sluice.sinks import tables
from sluice.sources.tables import read_table


def routed_table_append(spark: SparkSession, base_dir: str,
                        table: str = "classified_tweets") -> DataFrame:
    """Create the classified table on first append, append the batch twice, read it back."""
    db = tables.new_database(spark, "routing")
    target = f"{db}.{table}"
    # Written once to the shared checkpoint folder: both appends read it.
    ensure_checkpoint_dir(spark)
    rows = tweet_queries.classified_tweets(spark, base_dir).checkpoint()
    for _ in range(2):
        tables.guarded_append(rows, target)
    return spark.table(target)


def window_count_fields() -> dict[str, tables.FieldSpec]:
    """Field map of the per-window route counts table, in column order."""
    return {
        "window_start": tables.FieldSpec("timestamp", lambda e: e["window_start"]),
        "window_end": tables.FieldSpec("timestamp", lambda e: e["window_end"]),
        "route": tables.FieldSpec("string", lambda e: e["route"]),
        "count": tables.FieldSpec("bigint", lambda e: e["count"]),
    }


def windowed_counts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write per-window route counts through a field map into a new table."""
    db = tables.new_database(spark, "counts")
    target = f"{db}.tweet_window_counts"
    rows = tables.project_fields(tweet_queries.tweet_window_counts(spark, base_dir), window_count_fields())
    tables.guarded_append(rows, target)
    return spark.table(target)


def tweet_row_fields() -> dict[str, tables.FieldSpec]:
    """Field map of a routed-tweet row built from the element, its time and window.

    ``iso_time`` renders the element's time; ``window_start`` and
    ``window_end`` read the element's 20-second window.
    """
    from sluice.functions import times

    return {
        "tweet_id": tables.FieldSpec("string", lambda e: e["tweet_id"]),
        "tweet_txt": tables.FieldSpec("string", lambda e: e["tweet_txt"]),
        "timestamp": tables.FieldSpec("timestamp", lambda e: e["timestamp"]),
        "iso_time": tables.FieldSpec("string", lambda e: times.iso_utc(e["timestamp"])),
        "user_id": tables.FieldSpec("string", lambda e: e["user_id"]),
        "screen_name": tables.FieldSpec("string", lambda e: e["screen_name"]),
        "route": tables.FieldSpec("string", lambda e: e["route"]),
        "window_start": tables.FieldSpec("timestamp", lambda e: e["window_start"]),
        "window_end": tables.FieldSpec("timestamp", lambda e: e["window_end"]),
    }


def field_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed tweets shaped by a caller's ordered field map over element, time and window."""
    from sluice.operators import windows

    acc = windows.assign_window(tweet_queries.accepted_archive(spark, base_dir, routing.TWEET_COLUMNS),
                                "timestamp", windows.TWEET_WINDOW_MS)
    return tables.project_fields(acc, tweet_row_fields())


SINK_SCHEMA_CHECK_SQL = r"""
WITH d AS (
  SELECT DISTINCT table_name, position, lower(column_name) AS n,
         CASE upper(data_type) WHEN 'LONG' THEN 'BIGINT' WHEN 'INTEGER' THEN 'INT'
              ELSE upper(data_type) END AS t
  FROM sink_columns),
o AS (SELECT table_name, n, t, (row_number() OVER (PARTITION BY table_name ORDER BY position) - 1) AS i FROM d),
e AS (SELECT * FROM (VALUES (0, 'tweet_id', 'STRING'), (1, 'tweet_txt', 'STRING'), (2, 'timestamp', 'TIMESTAMP'),
                            (3, 'user_id', 'STRING'), (4, 'screen_name', 'STRING')) v(i, n, t)),
c AS (SELECT table_name, count(*) AS cnt FROM o GROUP BY table_name),
g AS (SELECT c.table_name, r.i FROM c, LATERAL (SELECT unnest(range(0, greatest(c.cnt, 5))) AS i) r),
x AS (
  SELECT g.table_name, min(g.i) FILTER (WHERE o.n IS DISTINCT FROM e.n OR o.t IS DISTINCT FROM e.t) AS fd
  FROM g LEFT JOIN o ON o.table_name = g.table_name AND o.i = g.i LEFT JOIN e ON e.i = g.i
  GROUP BY g.table_name)
SELECT table_name, fd IS NULL AS matches, fd::INTEGER AS first_difference FROM x
"""


def sink_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each declared output table matches the routed-tweet schema."""
    return tables.declared_schema_check(read_table(spark, base_dir, "sink_columns"))


def schema_guarded_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append classified tweets to every declared table whose schema matches.

    Each declared table is first created empty with its declared columns
    (in a fresh database per declared database name), then the append is
    attempted; a mismatching table is refused before any write.
    """
    declared = tables.declared_tables(read_table(spark, base_dir, "sink_columns"))
    # Routed once and written to the shared checkpoint folder; every
    # accepted append reads that copy instead of re-parsing the archive.
    ensure_checkpoint_dir(spark)
    rows = tweet_queries.classified_tweets(spark, base_dir).checkpoint()
    databases: dict[str, str] = {}
    outcomes = []
    for name, cols in declared.items():
        db_name, _, table_name = name.rpartition(".")
        if db_name.lower() not in databases:
            databases[db_name.lower()] = tables.new_database(spark, db_name or "default")
        db = databases[db_name.lower()]
        target = f"{db}.`{table_name}`"
        tables.create_table(spark, target, cols)
        try:
            tables.guarded_append(rows, target, create=False)
            outcome = "appended"
        except tables.SchemaMismatch:
            outcome = "refused"
        outcomes.append((name, outcome, spark.table(target).count()))
    return spark.createDataFrame(outcomes, "table_name string, outcome string, rows bigint")
