"""Languages: held-out accuracy, counts against plain Python, odd rows, calibration."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import languages
from tests.llm import helpers


def test_held_out_accuracy_and_calibration(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, f"{data_dir}/sf0.1")
    rows = found.join(docs, "doc_id").filter("held_out").collect()
    right = np.array([r.lang == r.lang_pred for r in rows])
    assert len(rows) > 2000 and right.mean() >= 0.98
    assert abs(np.mean([r.score for r in rows]) - right.mean()) < 0.02


def test_odd_rows(spark):
    docs = helpers.odd_documents(spark)
    rows = languages.name_languages(docs).collect()
    given = {r.doc_id: r.text for r in docs.collect() if r.doc_id}
    assert len(rows) == docs.count()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", given[r.doc_id] or "")) for r in rows if r.doc_id)
    assert {r.lang_pred for r in rows} == {"en", "de", "und"}
    unnamed = languages.name_languages(docs.drop("lang").selectExpr("*", "string(null) AS lang")).collect()
    assert {(r.lang_pred, r.score) for r in unnamed} == {("und", 0.0)}
    assert languages.name_languages(docs.limit(0)).count() == 0


def test_held_out_documents_teach_nothing(spark):
    """Wrong languages on the held-out quarter change no prediction."""
    texts = [" ".join(helpers.prose(helpers.random.Random(i), 30)) for i in range(80)]
    docs = helpers.documents(spark, texts)
    held_out = "crc32(cast(doc_id AS string)) % 4 = 2"
    other = docs.selectExpr("doc_id", "text", f"CASE WHEN {held_out} THEN 'xx' ELSE lang END AS lang")
    assert sorted(languages.name_languages(docs).collect()) == sorted(languages.name_languages(other).collect())


@pytest.mark.parametrize("at_once", [1, 2, 7, 1 << 20])
def test_counts_equal_plain_counts(monkeypatch, at_once):
    monkeypatch.setattr(languages, "_AT_ONCE", at_once)
    for text in ["Été, 2 über-Maß!", "a", " b ", "x" * 50, "one  two\n\nthree", "日本語 テキスト", *helpers.ODD_TEXTS[:5]]:
        plain = " " + re.sub(r"[\W\d_]+", " ", (text or "").lower())
        plain = plain.replace("  ", " ")
        grams = Counter(plain[i:i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1))
        grams[" "] -= 1  # the space before the text only leads to the first letter
        expected = sum(grams.values()) if plain.strip() else 0
        assert languages.sequence_counts(text).sum() == expected
        if plain.strip():
            assert sorted(c for c in languages.sequence_counts(text) if c) == sorted(c for c in grams.values() if c)


def test_marks_do_not_split_words():
    assert (languages.sequence_counts("e\u0301te\u0301") == languages.sequence_counts("ete")).all()


def test_penalty_leaves_weights_of_noise_at_zero():
    rng = np.random.default_rng(0)
    learner = languages.FollowTheLeader(40, 3, lasso=2.0)
    for _ in range(3000):
        label = int(rng.integers(3))
        places = np.unique(np.append(rng.integers(3, 40, 4), label))
        learner.learn(places, np.ones(len(places)), label)
    weight = learner.weights()
    assert (weight[:3].argmax(axis=1) == [0, 1, 2]).all()
    assert (weight[3:] == 0).mean() > 0.5


def test_temperature_restores_stretched_scores():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(20_000, 3)) * 2
    label = np.array([rng.choice(3, p=languages._shares(s)) for s in scores])
    assert languages.fit_temperature(scores * 5, label) == pytest.approx(5, rel=0.15)


def test_sample_is_bounded_and_ranked_before_the_shuffle(spark, capsys, monkeypatch):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'text' AS text", "if(id % 100 = 0, 'rare', 'common') AS lang")
    plans = []
    monkeypatch.setattr(languages, "save", lambda df, purpose: plans.append(df) or df)
    chosen = languages.training_sample(docs, 700).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in chosen} == {"rare": 50, "common": 650}
    plans[0].explain()
    assert capsys.readouterr().out.count("WindowGroupLimit") == 2
