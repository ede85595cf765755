"""Quality and toxicity: held-out accuracy on labelled tables and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm import boosting, quality, toxicity
from tests.llm import helpers


@pytest.mark.parametrize("query, label, least", [(quality.document_quality, "quality", 0.97),
                                                 (toxicity.document_toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_dir, query, label, least):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = query(spark, f"{data_dir}/sf0.1").filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r[label] for r in rows]) >= least


@pytest.mark.parametrize("rate", [quality.rate_quality, toxicity.rate_toxicity])
def test_odd_rows_and_no_labels(spark, rate):
    docs = helpers.odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)] + [(1, 0, 0), (None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        rows = rate(docs, known).collect()
        assert len(rows) == docs.count()
        assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
    assert {r.score for r in rows} == {0.5}
    assert rate(docs.limit(0), labels).count() == 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 5))
    label = ((rows[:, 0] > 0.4) != (rows[:, 3] > 0.6)).astype(float)
    model = boosting.fit(rows[:3000], label[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == label[3000:]).mean() > 0.97


def test_disguised_and_repeated_words():
    found = toxicity.terms("M0ron moronic MORON!!")
    assert {"moron$", "moronic$", "moro", "moro+"} <= found


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(4)
    truth = rng.random(6000) < 0.2
    votes = (rng.random((6000, 12)) < np.where(truth[:, None], 0.6, 0.03)).astype(np.float32)
    given = np.where(rng.random(6000) < 0.1, ~truth, truth)
    judged = toxicity.posterior_labels(votes, given.astype(float)) >= 0.5
    # The best possible judgement knows all rates that the table was drawn with.
    odds = np.log(0.2 / 0.8) + votes @ np.full(12, np.log(0.6 / 0.03)) + (1 - votes) @ np.full(12, np.log(0.4 / 0.97))
    best = odds + np.where(given, 1, -1) * np.log(0.9 / 0.1) >= 0
    wrong, fewest = (judged != truth).sum(), (best != truth).sum()
    assert (given != truth).sum() > 500
    assert wrong <= fewest + 12
