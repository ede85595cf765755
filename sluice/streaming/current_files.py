"""Word counts of a folder as it stands now, where a later upload replaces an earlier one.

Every micro-batch stores what it brought in folders of its own, named by its
number, so a batch that runs again replaces itself:

* ``uploads``: path, version and file id of each file seen;
* ``held``: the word counts of each file seen;
* ``changes``: signed counts, which take a replaced file's words back and add
  those of its successor.  Their sums are the current word counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions import tokens
from sluice.streaming import sinks

UPLOADS = "path string, modified_at timestamp, file_id long, batch_id long"
HELD = "path string, modified_at timestamp, file_id long, word string, count long, batch_id long"
CHANGES = "word string, count long, paths long, batch_id long"
FILE = ["path", "modified_at", "file_id"]


def _stored(spark: SparkSession, store: str, part: str, schema: str, before: int | None = None) -> DataFrame:
    """What earlier batches stored; a batch that runs again doesn't see itself."""
    rows = spark.read.schema(schema).parquet(f"{store}/{part}")
    return rows if before is None else rows.filter(F.col("batch_id") < before)


def _current(uploads: DataFrame) -> DataFrame:
    """Each path's current file: the last modified, then the one with the largest id."""
    latest = F.max(F.struct("modified_at", "file_id")).alias("latest")
    return uploads.groupBy("path").agg(latest).select("path", "latest.*")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed counts per word that turn the files of ``before`` into those of ``after``."""
    def per_path(held: DataFrame, sign: int) -> DataFrame:
        counts = held.filter("word IS NOT NULL").groupBy("path", "word").agg(F.sum("count").alias("count"))
        return counts.select("word", (F.col("count") * sign).alias("count"), F.lit(sign).cast("long").alias("paths"))

    changes = per_path(before, -1).unionByName(per_path(after, 1))
    return (changes.groupBy("word").agg(F.sum("count").alias("count"), F.sum("paths").alias("paths"))
            .filter("count != 0 OR paths != 0"))


def start(files: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow a stream of files and keep the word counts of the current ones in ``store``.

    ``files`` has ``path, modified_at, file_id, line``, one row per line; a file
    without lines has one row whose ``line`` is null.  A file may be spread over
    several micro-batches, and an older version may arrive after a newer one.
    Read the counts with :func:`current_counts`.
    """
    for part, schema in (("uploads", UPLOADS), ("held", HELD), ("changes", CHANGES)):
        columns = schema.rsplit(",", 1)[0]
        files.sparkSession.createDataFrame([], columns).write.mode("ignore").parquet(f"{store}/{part}/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def keep(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").parquet(f"{store}/{part}/batch_id={batch_id}")

        words = batch.select(*FILE, F.explode_outer(tokens.words("line")).alias("word"))
        counted = words.groupBy(*FILE, "word").agg(F.count("word").alias("count")).persist(StorageLevel.DISK_ONLY)
        try:
            keep(counted, "held")
            keep(counted.select(*FILE).distinct(), "uploads")
        finally:
            counted.unpersist()
        new = _stored(spark, store, "uploads", UPLOADS).filter(F.col("batch_id") == batch_id)
        old = _stored(spark, store, "uploads", UPLOADS, batch_id).join(new.select("path"), "path", "left_semi")

        def words_of(uploads: DataFrame) -> DataFrame:
            # The batch numbers let Spark skip the folders of batches that hold none of these files.
            wanted = uploads.join(_current(uploads), FILE, "left_semi")
            held = _stored(spark, store, "held", HELD).filter(F.col("batch_id") <= batch_id)
            return held.join(wanted, [*FILE, "batch_id"], "left_semi")

        keep(_changes(words_of(old), words_of(old.unionByName(new))), "changes")

    return sinks.start_batches(files, write, checkpoint, trigger)


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Every word of the current files: ``word, count, paths``, the number of paths that hold it."""
    changes = _stored(spark, store, "changes", CHANGES)
    return (changes.groupBy("word").agg(F.sum("count").alias("count"), F.sum("paths").alias("paths"))
            .filter("count > 0"))
