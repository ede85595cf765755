"""Command line: run a job or print a named query.

    python -m sluice word-count (--text <glob> | --lines <parquet>) --output <folder>
    python -m sluice filtered-count (--text <glob> | --lines <parquet>) [--pattern P]
                                    [--expected <parquet> [--report <folder>]]
    python -m sluice windowed-count (--text <glob> | --lines <parquet>) --output <folder> [--shards N]
    python -m sluice route --messages <parquet> --database D [--folder <folder>]
    python -m sluice route-stream (--topic <folder> | --brokers <host:port,...> --topics <name,...>)
                                  --database D [--folder <folder>] --checkpoint <folder> [--once]
    python -m sluice replay-rejects --database D
    python -m sluice query <name> --tables <folder> [--limit N]

``--text`` reads plain text files; ``--lines`` a table with ``file_id, line_no, line``.
Paths may be on any file system Spark can read.  The routing commands fill the tables
``classified_tweets``, ``general_tweets`` and ``rejected_tweets`` of a database and create
them if missing, in ``--folder`` if given.  Broker topics need Spark's Kafka package.  ``query`` runs one of the
named queries over a folder holding ``<table>.parquet`` files.
"""

from __future__ import annotations

import argparse
import sys


def _query_modules():
    from sluice.plans import label_queries, sink_queries, text_queries, tweet_queries

    return [text_queries, tweet_queries, label_queries, sink_queries]


def find_query(name: str):
    """The named query function called ``name``."""
    for module in _query_modules():
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"no query named {name}")


def _add_lines(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--text", help="folder or glob of text files")
    source.add_argument("--lines", help="Parquet table of lines")


def _read_lines(spark, args: argparse.Namespace):
    """The chosen lines, and the columns that identify one."""
    from sluice.sources import schemas, text

    if args.text:
        return text.read_lines(spark, args.text), ["line"]
    return spark.read.schema(schemas.TEXT_LINES).parquet(args.lines), ["file_id", "line_no"]


def _add_tables(command: argparse.ArgumentParser) -> None:
    command.add_argument("--database", required=True, help="database of the router's tables")
    command.add_argument("--folder", default=None, help="where to keep tables that are created")


def _topic(spark, args: argparse.Namespace):
    """The chosen message stream, and the columns that identify a message."""
    from sluice.sources import messages

    if args.topic:
        return messages.read_stream(spark, args.topic), messages.MESSAGE_KEY
    if not args.topics:
        raise SystemExit("--brokers needs --topics")
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", args.brokers)
               .option("subscribe", args.topics).option("startingOffsets", "earliest").load())
    return messages.from_kafka(records), messages.RECORD_KEY


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run the chosen command."""
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count")
    _add_lines(wc)
    wc.add_argument("--output", required=True)
    fc = sub.add_parser("filtered-count")
    _add_lines(fc)
    fc.add_argument("--pattern", default="Flourish|stomach")
    fc.add_argument("--expected", default=None, help="rows word, count that the result must equal")
    fc.add_argument("--report", default=None, help="where to write every difference before failing")
    wn = sub.add_parser("windowed-count")
    _add_lines(wn)
    wn.add_argument("--output", required=True)
    wn.add_argument("--shards", type=int, default=None)
    rt = sub.add_parser("route")
    rt.add_argument("--messages", required=True)
    _add_tables(rt)
    rs = sub.add_parser("route-stream")
    source = rs.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="folder where messages land as Parquet files")
    source.add_argument("--brokers", help="Kafka servers")
    rs.add_argument("--topics", help="Kafka topics to read")
    _add_tables(rs)
    rs.add_argument("--checkpoint", required=True)
    rs.add_argument("--once", action="store_true", help="stop when everything available is routed")
    rr = sub.add_parser("replay-rejects")
    rr.add_argument("--database", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--limit", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from sluice.session import DEFAULT_CONF, build_session

    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName("sluice")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()

    from sluice.plans import jobs, router
    from sluice.sources import messages

    if args.command == "word-count":
        lines, _ = _read_lines(spark, args)
        result = jobs.word_count_job(lines, args.output)
        print(f"words: {result.counts.count()}  blank lines: {result.metrics.get['emptyLines']}")
    elif args.command == "filtered-count":
        lines, _ = _read_lines(spark, args)
        expected = spark.read.parquet(args.expected) if args.expected else None
        result = jobs.filtered_count_job(lines, args.pattern, expected, report=args.report)
        result.counts.show(truncate=False)
        print(result.metrics.get)
    elif args.command == "windowed-count":
        lines, key = _read_lines(spark, args)
        out = jobs.windowed_count_job(lines, args.output, key, num_shards=args.shards)
        print(f"window-word rows: {out.count()}")
    elif args.command == "route":
        names = router.table_names(args.database)
        routed = router.backfill(messages.read_archive(spark, args.messages), names, args.folder)
        routed.groupBy("route").count().show()
    elif args.command == "route-stream":
        from sluice.streaming import router as stream_router

        stream, key = _topic(spark, args)
        stream_router.start(spark, stream, router.table_names(args.database), args.checkpoint, key=key,
                            folder=args.folder, trigger={"availableNow": True} if args.once else None,
                            report=lambda batch_id, counters: print(f"batch {batch_id}: {counters}", flush=True),
                            ).awaitTermination()
    elif args.command == "replay-rejects":
        router.replay_rejects(spark, router.table_names(args.database)).groupBy("route").count().show()
    elif args.command == "query":
        find_query(args.name)(spark, args.tables).show(args.limit, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
