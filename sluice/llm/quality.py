"""Quality of documents from boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import boosting
from sluice.llm.labelled import fold, labelled_sample
from sluice.llm.shingles import word_hashes
from sluice.sources.tables import table_path

#: Labelled documents the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.3

_SYMBOLS = np.frombuffer(b"#$%&*+<=>@^_`{|}~\\", dtype=np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """Shares and means that describe how a text is written, from all of it.

    A null, empty or blank text has the value 0 throughout.
    """
    data = (text or "").encode("utf-8", "replace")
    words = word_hashes(text)
    n, size = len(words), len(data)
    if not n:
        return [0.0] * 18
    count = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    lines = [line for line in text.split("\n") if line.strip()]
    _, times = np.unique(words, return_counts=True)
    runs = words[:-4] * np.uint64(3) + words[1:-3] * np.uint64(5) + words[4:] * np.uint64(7)
    return [
        np.log1p(n), size / n, upper / max(1, upper + lower), count[48:58].sum() / size,
        count[_SYMBOLS].sum() / n, count[ord("|")] / n, count[ord("!")] / n, count[ord(".")] / n,
        count[ord(",")] / n, count[128:].sum() / size, (count[_SYMBOLS] > 0).sum(),
        len(times) / n, times.max() / n, (words[1:] == words[:-1]).sum() / n,
        1 - len(np.unique(runs)) / max(1, len(runs)) if n > 4 else 0.0,
        len(lines) / n, 1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    ]


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "stats": [text_statistics(t) for t in batch["text"]]})


def fit_quality(sample: DataFrame) -> boosting.Trees:
    """Fit the classifier to a bounded table of ``text`` and ``label``.

    Only the statistics reach the driver: eighteen numbers a row.
    """
    rows = sample.select("text", "label").mapInPandas(_described, "label double, stats array<double>").toPandas()
    rows = rows.sort_values(["label"], kind="stable")
    stats = np.array(rows["stats"].tolist(), dtype=float).reshape(len(rows), -1 if len(rows) else 18)
    order = np.lexsort(stats.T)  # the same model whatever order the rows came in
    return boosting.fit(stats[order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = np.array([text_statistics(t) for t in batch["text"]], dtype=float).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(stats) if len(batch) else []})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from labels outside the held-out fifth.

    The result has one row per row of ``docs``: ``doc_id``, ``held_out`` (the
    label of this id was never learned from), ``score`` and ``predicted`` (1
    from a score of 0.3).  Null and empty texts are scored like any other.  An
    id of null is not held out.  Without usable labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", fold(5) != 0, TRAINING_ROWS)
    scored = score_quality(docs, fit_quality(sample))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return rate_quality(spark.read.parquet(table_path(base_dir, "documents")),
                        spark.read.parquet(table_path(base_dir, "labels")))
