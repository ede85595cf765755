"""Toxic documents by weak supervision.

Many weak voters look at a text: one for each word or word stem of a lexicon,
and a few patterns.  The lexicon is found in labelled documents, so it follows
the languages and the word forms of the corpus.  A generative model treats the
true label as hidden, estimates how often each voter fires on either kind of
document and how strongly voters repeat each other, and gives every sample
document a posterior label.  A linear classifier trained on those posteriors
scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.labelled import fold, labelled_sample
from sluice.sources.tables import table_path

#: Labelled documents the voters and the classifier are fitted on, at most.
TRAINING_ROWS = 12_000
TOXIC_FROM = 0.7
LEXICON_SIZE = 500

_WORD = re.compile(r"[^\W_]+")
#: Letters that digits stand for in disguised spellings.
_DIGIT_LETTERS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"})
_STEMS = range(4, 9)


def terms(text: str | None, starts: set[str] | None = None) -> set[str]:
    """The distinct words of a text, ending in ``$``, and their stems of 4 to 8 letters.

    A stem that several distinct words share is also listed with a ``+``.

    Case is folded, and digits inside a word are read as the letters they
    stand for in disguised spellings.  With ``starts``, only terms with one of
    these first four characters are listed.
    """
    found = set()
    for word in set(_WORD.findall((text or "").lower())):
        if not word.isalpha():
            word = word.translate(_DIGIT_LETTERS)
        whole = word + "$"
        if starts is not None and whole[:_STEMS[0]] not in starts:
            continue
        found.add(whole)
        for n in _STEMS:
            if len(word) < n:
                break
            stem = word[:n]
            found.add(stem + "+" if stem in found else stem)
    return found


#: Digits between letters, found by the digits, which are rarer than letters.
_DISGUISED = re.compile(r"[0134578](?<=[^\W\d_].)[0134578]*[^\W\d_]")


def patterns(text: str | None) -> list[bool]:
    """Votes that need no lexicon: shouting, repeated exclamation marks, disguised spellings."""
    text = text or ""
    return [len(text) > 20 and text.isupper(), "!!" in text, _DISGUISED.search(text) is not None]


PATTERNS = 3


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each term, toxic and other, added up within a task."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label >= 0.5 else other).update(terms(text))
    names = list(toxic | other)
    yield pd.DataFrame({"term": pd.Series(names, dtype=object), "toxic": [toxic[t] for t in names],
                        "other": [other[t] for t in names]}).astype({"toxic": "int64", "other": "int64"})


def find_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> list[str]:
    """The terms that most clearly mark toxic documents of a labelled sample.

    Terms are ranked by how far their log-odds between toxic and other
    documents lie above zero, after two standard errors; at least three toxic
    documents must hold a term.
    """
    totals = sample.agg(F.count_if(F.col("label") >= 0.5), F.count_if(F.col("label") < 0.5)).first()
    counts = (sample.select("text", "label").mapInPandas(_term_counts, "term string, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    a, b = F.col("toxic") + 0.5, F.col("other") + 0.5
    odds = F.log(a / (totals[0] - F.col("toxic") + 0.5)) - F.log(b / (totals[1] - F.col("other") + 0.5))
    error = F.sqrt(1 / a + 1 / b + 1 / (totals[0] - F.col("toxic") + 0.5) + 1 / (totals[1] - F.col("other") + 0.5))
    best = (counts.filter("toxic >= 3").withColumn("clear", odds - 2 * error).filter("clear > 0.5")
            .orderBy(F.desc("clear"), "term").limit(size))
    return [row.term for row in best.select("term").collect()]


def votes(texts: pd.Series, place: dict[str, int]) -> np.ndarray:
    """One row of votes per text: lexicon terms first, then patterns.

    Only words that start like a term of the lexicon are cut into stems.
    """
    out = np.zeros((len(texts), len(place) + PATTERNS), dtype=np.float32)
    starts = {term[:_STEMS[0]] for term in place}
    for i, text in enumerate(texts):
        out[i, [place[t] for t in terms(text, starts) & place.keys()]] = 1
        out[i, len(place):] = patterns(text)
    return out


def posterior_labels(vote: np.ndarray, label: np.ndarray, rounds: int = 50, start: float = 0.9) -> np.ndarray:
    """Probability of each document being toxic under a generative model of the votes.

    A voter fires on toxic and on other documents at its own two rates, which
    expectation maximisation estimates.  Voters that fire together on
    documents of the same kind repeat each other; each one's evidence is
    divided by the sum of its correlations within a kind, so a word and its
    stems count about once.  The given labels are one more voter, whose rates
    are estimated too; ``start`` is how often they are right at first.  The
    estimates are final when no document's probability moves by a hundredth.
    """
    marked = label >= 0.5
    p = np.where(marked, start, 1 - start)
    for _ in range(rounds):
        kinds = (p, 1 - p)
        rates = [(w @ vote + 0.5 * vote.mean(axis=0)) / (w.sum() + 0.5) for w in kinds]
        rates = [np.clip(r, 1e-4, 1 - 1e-4) for r in rates]
        repeats = np.zeros((vote.shape[1],) * 2)
        for w, r in zip(kinds, rates):
            around = (vote - r) * np.sqrt(w / max(w.sum(), 1e-9))[:, None]
            cov = around.T @ around
            spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            repeats = np.maximum(repeats, np.clip(cov / spread / spread[:, None], 0, 1))
        weight = 1 / np.maximum(1, (repeats * (repeats > 0.1)).sum(axis=1))
        on, off = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        share = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        # One imaginary document of each kind keeps the labels' own rates off 0 and 1.
        hit, slip = ((w @ marked + first) / (w.sum() + 1) for w, first in zip(kinds, (start, 1 - start)))
        given = np.where(marked, np.log(hit / slip), np.log((1 - hit) / (1 - slip)))
        log_odds = np.log(share / (1 - share)) + vote @ (weight * (on - off)) + (weight * off).sum() + given
        before, p = p, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(p - before).max(initial=0) < 0.01:
            break
    return p


@dataclass
class ToxicityModel:
    """The lexicon with each term's column, and the weights of the linear classifier."""

    place: dict[str, int]
    weight: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-(votes(texts, self.place) @ self.weight + self.bias)))


def _votes_of(place: dict[str, int]):
    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = np.packbits(votes(batch["text"], place).astype(bool), axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "votes": [r.tobytes() for r in packed]})

    return voted


def fit_toxicity(sample: DataFrame, steps: int = 12, ridge: float = 0.3) -> ToxicityModel:
    """Fit voters, label model and classifier to a bounded table of ``text`` and ``label``.

    The driver receives one bit per voter and row.
    """
    place = {term: i for i, term in enumerate(find_lexicon(sample))}
    width = len(place) + PATTERNS
    rows = (sample.mapInPandas(_votes_of(place), "doc_id long, label double, votes binary")
            .toPandas().sort_values(["doc_id", "votes"]))
    if not len(rows):
        return ToxicityModel(place, np.zeros(width), 0.0)
    packed = np.frombuffer(b"".join(rows["votes"]), dtype=np.uint8).reshape(len(rows), -1)
    vote = np.unpackbits(packed, axis=1)[:, :width].astype(np.float32)
    target = posterior_labels(vote, rows["label"].to_numpy())
    inputs = np.hstack([vote, np.ones((len(vote), 1), dtype=np.float32)]).astype(float)
    cost = np.diag(np.append(np.full(width, ridge), 1e-6))
    weight = np.zeros(width + 1)
    for _ in range(steps):  # Newton steps of a logistic regression with an L2 penalty
        p = 1 / (1 + np.exp(-np.clip(inputs @ weight, -30, 30)))
        bend = np.maximum(p * (1 - p), 1e-6)
        weight += np.linalg.solve((inputs * bend[:, None]).T @ inputs + cost, inputs.T @ (target - p) - cost @ weight)
    weight, bias = weight[:-1], weight[-1]
    return ToxicityModel(place, weight, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch["text"]).astype(float)})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from labels outside the held-out third.

    The result has one row per row of ``docs``: ``doc_id``, ``held_out`` (the
    label of this id was never learned from), ``score`` and ``predicted`` (1
    from a score of 0.7).  Null and empty texts get the score of a text
    without votes.  An id of null is not held out.  Without usable labels
    every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", fold(3) != 1, TRAINING_ROWS)
    scored = score_toxicity(docs, fit_toxicity(sample))
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    return rate_toxicity(spark.read.parquet(table_path(base_dir, "documents")),
                         spark.read.parquet(table_path(base_dir, "labels")))
