"""The rows before and after each row in a global order, without a global sort task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import save


def with_neighbours(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``previous`` and ``next``: the neighbouring rows of ``rows`` as structs.

    ``rows`` should be narrow.  The order ought to be total; rows that tie are
    neighbours in any order.  Rows are dealt out by range, neighbours are found
    within each range, and only the first and last row of every range meet in
    one task.  At the ends the neighbour is null.
    """
    columns = [F.col(c) for c in rows.columns]
    wide = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = save(rows.repartitionByRange(wide, *order).sortWithinPartitions(*order)
                  .select(F.struct(*columns).alias("row"), *columns, F.spark_partition_id().alias("range"),
                          F.monotonically_increasing_id().alias("at")), "ordered")
    ends = placed.groupBy("range").agg(F.min_by("row", "at").alias("first"), F.max_by("row", "at").alias("last"))
    along = Window.orderBy("range")
    ends = save(ends.select("range", F.lag("last").over(along).alias("before"),
                            F.lead("first").over(along).alias("after")), "range-ends")
    inside = Window.partitionBy("range").orderBy("at")
    # The broadcast side has one row for each shuffle partition.
    return (placed.withColumn("previous", F.lag("row").over(inside)).withColumn("next", F.lead("row").over(inside))
            .join(F.broadcast(ends), "range")
            .select(*columns, F.coalesce("previous", "before").alias("previous"),
                    F.coalesce("next", "after").alias("next")))
