"""Streaming sinks: append to a Parquet store, or keep each batch's updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sinks import files, tables


def start_append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet store with exactly-once commits.

    The file sink records each committed batch in the store's metadata log;
    reading the store's root folder sees committed files only.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_table_append(df: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a catalog table, creating it on the first batch.

    An existing table must have the stream's ordered column names and types;
    otherwise the start is refused before any batch runs.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        tables.require_columns(spark, table, tables.columns_of(df.schema))
    else:
        tables.create_database(spark, table)
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.toTable(table)


def start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch and its number to ``write``, which must bear repetition."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_updates(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                  trigger: dict | None = None, name: str | None = None, keys: list[str] | None = None,
                  merge_every: int = 50) -> StreamingQuery:
    """Write every firing of a stateful stream to ``path/batch_id=<n>``.

    With ``keys`` only the last row of each key matters: every ``merge_every``
    micro-batches the firings so far become one, and the merged folders go once
    the next micro-batch proves the merge complete.  Disk use then follows the
    number of keys.  Folders that an earlier run left are merged too, but stay.
    """
    written: list[int] = []  # firings of this run, of which the first may be a merged one

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if keys and len(written) > 1 and written[-1] % merge_every == 0:
            for old in written[:-1]:
                _remove_own(spark, f"{path}/batch_id={old}")
            del written[:-1]
        if keys and batch_id and batch_id % merge_every == 0:
            earlier = read_firings(spark, path).filter(F.col("batch_id") < batch_id)
            values = [c for c in batch.columns if c not in keys]
            both = earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id)))
            batch = latest_values(both, keys, values).select(*batch.columns)
        # Overwriting the batch's own folder makes a retried batch idempotent.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        written.append(batch_id)

    return start_batches(df, write, checkpoint, trigger, name, output_mode)


def _remove_own(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def start_window_files(df: DataFrame, dest: str, checkpoint: str, num_shards: int = 3,
                       trigger: dict | None = None) -> StreamingQuery:
    """Write the lines of closed windows, each window once into its own folder.

    See :func:`sluice.streaming.counts.closed_window_lines` for ``df``.  A
    micro-batch that runs again replaces its own windows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_per_window(batch, "value", dest, num_shards, mode="replace")

    return start_batches(df, write, checkpoint, trigger)


def read_firings(spark: SparkSession, path: str) -> DataFrame:
    """All firings written by :func:`start_updates`, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def latest_values(firings: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted value of each key: the row from its highest batch."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (firings.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop; re-raise a failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
