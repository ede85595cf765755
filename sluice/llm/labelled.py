"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import save


def fold(buckets: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, bound: int) -> DataFrame:
    """At most ``bound`` labelled documents with their ``text`` and ``label``.

    ``usable`` selects label rows, e.g. to leave out a held-out fold.  Ids are
    taken in hash order, so the same labels always give the same sample.  Rows
    that label one id more than once are averaged; null labels and ids are
    left out.  The result is spread evenly over the cluster.
    """
    known = labels.filter(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.avg(F.col(label).cast("double")).alias("label"))
    known = save(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound), "labelled-ids")
    # The broadcast side has at most `bound` narrow rows.
    return save(docs.select("doc_id", "text").dropna(subset=["doc_id"]).join(F.broadcast(known), "doc_id")
                .repartition(docs.sparkSession.sparkContext.defaultParallelism), "labelled-texts")
