"""Search for texts with similar fingerprints, against all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sluice.llm import spotsigs
from tests.llm import helpers


def _texts():
    rng = random.Random(8)
    texts = []
    for size in (2, 8, 40, 120, 400):
        for _ in range(3):
            words = [w if rng.random() < 0.7 else "the" for w in helpers.prose(rng, size)]
            for changes in (0, 0, 1, 3, 6):
                copy = list(words)
                for _ in range(changes):
                    copy[rng.randrange(size)] = "changed"
                texts.append(" ".join(copy))
    return texts + helpers.ODD_TEXTS


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_search_equals_all_pairs(spark, least):
    docs = helpers.documents(spark, _texts())
    rows = docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("found")).collect()
    sets = {r.doc_id: frozenset(r.found) for r in rows if r.found}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    wanted = {first[s] for i, s in sets.items() if i % 3 == 0}
    want = {(a, b): round(len(s & t) / len(s | t), 9) for s, a in first.items() for t, b in first.items()
            if a in wanted and a != b and len(s & t) >= least * len(s | t)}

    links, members = spotsigs.find_alike(docs, F.col("doc_id") % 3 == 0, least)
    found = links.collect()
    assert len(found) == len(want) > 20
    assert {(r.class_id, r.other_id): round(r.likeness, 9) for r in found} == want
    assert {r.doc_id: r.class_id for r in members.collect()} == {i: first[s] for i, s in sets.items()}


def test_odd_rows(spark):
    docs = helpers.odd_documents(spark)
    links, members = spotsigs.find_alike(docs, F.lit(True))
    assert links.filter("class_id IS NULL OR other_id IS NULL").count() == 0
    assert members.filter("doc_id IS NULL").count() == 0
    assert [t.count() for t in spotsigs.find_alike(docs.limit(0), F.lit(True))] == [0, 0]
