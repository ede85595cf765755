"""Language of documents from the letter sequences they are written with.

Texts become weighted counts of one, two and three letters in a row, hashed
into a fixed number of buckets.  A multinomial logistic regression learns from
them one document at a time (follow the regularised leader, with an elastic-net
penalty that leaves most weights at zero).  A temperature fitted on documents
it has not learned from then makes its scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.labelled import fold
from sluice.llm.storage import save
from sluice.sources.tables import table_path

#: Documents the classifier is fitted on, at most, and of these from one language.
TRAINING_ROWS, FROM_ONE_LANGUAGE = 6_000, 1_000
UNDETERMINED = "und"
LONGEST = 3
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS

_SPACE, _SKIPPED = 32, 0
#: Letters are counted in slices of this many characters.
_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Every character's lower-case letter; marks are skipped, all else is a space."""
    kinds = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x33480):  # no letters are assigned beyond
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            kinds[code] = ord(lower[0])
        elif category(char).startswith("M"):
            kinds[code] = _SKIPPED
    return kinds


def sequence_counts(text: str | None) -> np.ndarray:
    """How often letter sequences fall into each bucket, over the whole text.

    Case is ignored, and whatever stands between words counts as one space.
    A text without letters has no counts.
    """
    counts = np.zeros(BUCKETS, dtype=np.int64)
    last, any_letter = np.array([_SPACE], dtype=np.uint32), False
    for at in range(0, len(text or ""), _AT_ONCE):
        codes = _letters()[np.frombuffer(text[at:at + _AT_ONCE].encode("utf-32-le", "replace"), dtype="<u4")]
        codes = np.concatenate([last, codes[codes != _SKIPPED]])
        codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
        any_letter = any_letter or bool((codes != _SPACE).any())
        mixed = codes
        for n in range(1, LONGEST + 1):
            if n > 1:
                mixed = mixed[:-1] * np.uint32(0x9E3779B1) + codes[n - 1:]
            # Sequences that lie in the previous slice alone were counted there.
            new = mixed[max(0, len(last) - n + 1):] * np.uint32(0x85EBCA6B)
            counts += np.bincount(new >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
        last = codes[1 - LONGEST:]
    return counts if any_letter else np.zeros(BUCKETS, dtype=np.int64)


def _documents_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of a task with each bucket; the number of all documents follows as one more bucket."""
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            found[:-1] += sequence_counts(text) > 0
        found[-1] += len(batch)
    held = np.flatnonzero(found)
    yield pd.DataFrame({"bucket": held, "n": found[held]})


def bucket_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all of ``docs``.

    Each task sends its sums, so what is shuffled depends on the number of
    buckets and not on the texts.
    """
    counts = (docs.select("text").mapInPandas(_documents_with, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")))
    found = np.zeros(BUCKETS + 1)
    for row in counts.collect():  # one row per bucket
        found[row.bucket] = row.n
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def training_sample(docs: DataFrame, bound: int = TRAINING_ROWS) -> DataFrame:
    """At most ``bound`` documents with their ``text`` and ``lang``, from all languages alike.

    Languages take turns in hash order of the ids, so that a rare one is not
    lost beside a common one.  Of rows with the same id and language, one is used.
    The bound for one language is low enough for Spark to rank within each
    task before it brings the ids of a language together.
    """
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.select("doc_id", "lang").distinct().withColumn("turn", F.row_number().over(turn))
    ids = save(ids.filter(F.col("turn") <= FROM_ONE_LANGUAGE).orderBy("turn", "lang").limit(bound), "language-ids")
    # The broadcast side has at most `bound` narrow rows.
    found = docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"])
    return found.groupBy("turn", "lang").agg(F.min("text").alias("text"))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [sequence_counts(text) for text in batch["text"]]
        held = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame({"turn": batch["turn"], "lang": batch["lang"],
                            "buckets": [h.astype("<u2").tobytes() for h in held],
                            "counts": [c[h].astype("<f4").tobytes() for c, h in zip(counts, held)]})


def weighted(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Values of one document's buckets, scaled to length 1."""
    values = (1 + np.log(counts)) * idf[buckets]
    return values / max(1e-9, np.sqrt(values @ values))


def _shares(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Multinomial logistic regression that learns one sparse row at a time.

    Each weight has its own learning rate, which falls with the gradients seen
    so far.  ``lasso`` holds weights at zero until the evidence outgrows it,
    ``ridge`` shrinks the others.
    """

    def __init__(self, width: int, classes: int, rate: float = 1.0, lasso: float = 0.05, ridge: float = 0.01):
        self.pull, self.squares = np.zeros((width, classes)), np.zeros((width, classes))
        self.rate, self.lasso, self.ridge = rate, lasso, ridge

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[places]
        return (np.sign(pull) * np.minimum(0, self.lasso - np.abs(pull))
                / ((1 + np.sqrt(self.squares[places])) / self.rate + self.ridge))

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weight = self.weights(places)
        miss = _shares(values @ weight)
        miss[label] -= 1
        slope = values[:, None] * miss
        before = self.squares[places]
        after = before + slope ** 2
        self.pull[places] += slope - (np.sqrt(after) - np.sqrt(before)) / self.rate * weight
        self.squares[places] = after


def fit_temperature(scores: np.ndarray, label: np.ndarray) -> float:
    """The divisor of ``scores`` under which the labels are likeliest, from 1/50 to 50."""
    if not len(label):
        return 1.0
    steps = np.geomspace(0.02, 50, 120)
    loss = [-np.log(np.maximum(_shares(scores / t)[np.arange(len(label)), label], 1e-12)).mean() for t in steps]
    return float(steps[np.argmin(loss)])


@dataclass
class LanguageModel:
    """Languages in column order, their weights for each bucket, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weight: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        counts = sequence_counts(text)
        held = np.flatnonzero(counts)
        if not len(held) or not self.languages:
            return UNDETERMINED, 0.0
        shares = _shares(weighted(held, counts[held], self.idf) @ self.weight[held] / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def fit_languages(docs: DataFrame, passes: int = 3) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``.

    Bucket weights cover all of them.  The classifier sees a bounded sample,
    of which every fifth document is kept back for the temperature.  The
    driver receives the sample's bucket counts.
    """
    docs = docs.dropna(subset=["doc_id", "text", "lang"])
    idf = bucket_weights(docs)
    rows = training_sample(docs).mapInPandas(_counted, "turn int, lang string, buckets binary, counts binary").toPandas()
    rows = rows[rows["buckets"].str.len() > 0].sort_values(["turn", "lang"])
    languages = sorted(rows["lang"].unique())
    examples = []
    for lang, buckets, counts in zip(rows["lang"], rows["buckets"], rows["counts"]):
        buckets = np.frombuffer(buckets, dtype="<u2").astype(np.int64)
        examples.append((buckets, weighted(buckets, np.frombuffer(counts, dtype="<f4"), idf), languages.index(lang)))
    kept_back = rows["turn"].to_numpy() % 5 == 0
    learner = FollowTheLeader(BUCKETS, len(languages))
    for _ in range(passes):
        for example, is_back in zip(examples, kept_back):
            if not is_back:
                learner.learn(*example)
    weight = learner.weights()
    judged = [(values @ weight[buckets], label) for (buckets, values, label), back in zip(examples, kept_back) if back]
    scores, label = (np.array(part) for part in zip(*judged)) if judged else (np.zeros((0, 1)), np.zeros(0, dtype=int))
    return LanguageModel(languages, idf, weight.astype(np.float32), fit_temperature(scores, label))


def name_languages(docs: DataFrame) -> DataFrame:
    """Name the language of every document after learning from those outside the held-out quarter.

    The result has one row per row of ``docs``: ``doc_id``, ``held_out`` (this
    document was never learned from), ``lang_pred`` and ``score``, the
    probability of that language.  Texts that are null or have no letter are
    ``und`` with a score of 0, and so are all when no document names its
    language.  Rows without an id are not held out, but not learned from either.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    model = fit_languages(docs.filter(fold(4) != 2))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [lang for lang, _ in found],
                                "score": [score for _, score in found]})

    named_docs = docs.select("doc_id", "text").mapInPandas(named, "doc_id long, lang_pred string, score double")
    return named_docs.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all ``documents``."""
    return name_languages(spark.read.parquet(table_path(base_dir, "documents")))
