"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, base_dir)``.  Its result is written
as Parquet and read again as the next stage's ``docs``, so a failed stage can
start anew from files.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import minhash, mixing, packing, quality, toxicity
from sluice.llm.storage import save
from sluice.sources.tables import table_path


def _without(docs: DataFrame, scored: DataFrame, rejected: str) -> DataFrame:
    """The rows of ``docs`` whose id no rejected score names."""
    gone = save(scored.filter(rejected).select("doc_id").dropna().distinct(), "rejected-ids")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return _without(docs, quality.rate_quality(docs, labels), "predicted = 0")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier flags."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return _without(docs, toxicity.rate_toxicity(docs, labels), "predicted = 1")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of texts alike to four fifths or more."""
    return minhash.drop_near_duplicates(docs, least=80)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw four fifths of the tokens by the corpus weights, each document at most once."""
    return mixing.draw_mix(docs, mixing.corpus_tree(), mixing.token_estimate(), mixing.WEIGHTS, mixing.BUDGET,
                           epochs=1, only_rows=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, packing.byte_tokens())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
