"""Near-duplicate groups against all pairs, large groups of copies, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import corpus_pipeline
from sluice.llm import components, minhash, shingles
from tests.llm import helpers


def _check(spark, texts):
    found = {r.doc_id: r for r in minhash.near_duplicates(helpers.documents(spark, texts)).collect()}
    expected = helpers.near_groups(dict(enumerate(texts)))
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert all(r.n_shingles == len(helpers.shingles(texts[i])) for i, r in found.items())


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        words = helpers.prose(rng, rng.choice([3, 20, 80, 200]))
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append((" " if rng.random() < 0.5 else "\n").join(copy).upper())
    _check(spark, texts + helpers.ODD_TEXTS)


def test_clump_larger_than_a_cell(spark, monkeypatch):
    rng = random.Random(2)
    words = helpers.prose(rng, 100)
    texts = []
    for i in range(60):
        copy = list(words)
        for k in range(i % 7):
            copy[rng.randrange(len(copy))] = f"w{i}x{k}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(minhash, "CELL", 16)
    _check(spark, texts)


def test_corpus_drops_copies_alike_to_four_fifths(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(20):
        words = helpers.prose(rng, 104)
        texts += [" ".join(words), " ".join(words[:50] + ["changed"] + words[51:100] + ["end"] + words[101:])]
    alike = [len(a & b) / len(a | b) for a, b in zip(*[iter(map(helpers.shingles, texts))] * 2)]
    assert all(0.8 <= s < 0.85 for s in alike)
    docs = helpers.documents(spark, texts)
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()}
    assert kept == {i for i, first in helpers.near_groups(dict(enumerate(texts)), 80).items() if i == first}
    assert kept == set(range(0, 40, 2))
    assert all(r.kept for r in minhash.near_duplicates(docs).collect())


def test_odd_rows(spark):
    docs = helpers.odd_documents(spark)
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
    assert minhash.drop_near_duplicates(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (90, 95)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = [t and t[:200] for t in helpers.ODD_TEXTS] + ["a" * 50, " ab  cd" * 9, "x " + "y" * 20 + " z", "Été ABC\tabc"]
    whole = [shingles.word_hashes(t).tolist() for t in texts]
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(shingles, "BLOCK_BYTES", size)
        assert [shingles.word_hashes(t).tolist() for t in texts] == whole


def test_very_long_text_needs_little_memory():
    text = "some words of a made-up text " * 1_700_000  # 49 MB
    tracemalloc.start()
    assert len(shingles.shingle_set(text)) == 6
    assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    tracemalloc.stop()
