"""Token files, source mixes and packed sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from sluice.llm import mixing, packing, token_files
from tests.llm import helpers


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_the_tokenizer(model):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(model)
    encoder, rng = token_files.Encoder(model), random.Random(6)
    texts = ["".join(rng.choices(["a", "b", " ", "\n", "'s", "é", "　", "7", "!", "\t", "word", "<|endoftext|>"], k=rng.randint(0, 30)))
             for _ in range(500)] + ["<|endoftext|> x"]
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == expected


def test_token_files_round_trip(spark, tmp_path, model):
    docs = helpers.odd_documents(spark)
    folder = f"{tmp_path}/tokens"
    token_files.write_tokens(docs.repartition(5), folder, model)
    encoder = token_files.Encoder(model)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start, expected = 0, []
    for row in rows:
        ids = encoder.encode([row.text or ""])[0] + b"\x02\0\0\0"
        expected.append((row.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    found = sorted(map(tuple, token_files.token_starts(spark, folder).collect()), key=lambda r: r[1])
    assert found == expected
    assert {r.doc_id for r in token_files.read_tokens(spark, folder, {4, 7}).collect()} == {4, 7}


def test_budgets_follow_weights_and_shortages_stay_near(spark):
    leaves = spark.createDataFrame([("x", "a", 100), ("x", "b", 10), ("y", "a", 1000), ("z", "a", 5)],
                                   "domain string, lang string, tokens long")
    found = {(r.domain, r.lang): r.budget for r in mixing.share_out(
        leaves, ["domain", "lang"], {"domain": {"z": 0.0}}, 160, 1).collect()}
    assert found == pytest.approx({("x", "a"): 70, ("x", "b"): 10, ("y", "a"): 80, ("z", "a"): 0})


def test_zero_weights_cost_no_budget(spark):
    leaves = spark.createDataFrame([("x", "a", 1000), ("x", "b", 10), ("y", "a", 0), ("y", "b", 1000)],
                                   "domain string, lang string, tokens long")
    found = {(r.domain, r.lang): r.budget for r in mixing.share_out(
        leaves, ["domain", "lang"], {"lang": {"a": 0.0}}, 160, 1).collect()}
    assert found == pytest.approx({("x", "a"): 0, ("x", "b"): 10, ("y", "a"): 0, ("y", "b"): 150})


def test_drawn_rows_stay_as_they_were(spark):
    docs = helpers.odd_documents(spark)
    rows = mixing.draw_mix(docs, mixing.corpus_tree(), mixing.token_estimate(), {}, 1.0, epochs=1, only_rows=True)
    assert rows.columns == docs.columns and set(rows.collect()) <= set(docs.collect()) and rows.count() > 10


@pytest.mark.parametrize("epochs", [1, 3])
def test_mix_takes_the_first_rows_that_fit(spark, epochs):
    rng = random.Random(7)
    docs = helpers.documents(spark, ["x" * rng.randint(1, 400) for _ in range(600)])
    tree = {"source": docs["source"]}
    mix = mixing.draw_mix(docs, tree, mixing.token_estimate(), {"source": {"s0": 3.0}}, 0.7, epochs)
    rows = mix.collect()
    size = {r.doc_id: -(-r.n_chars // 4) for r in docs.collect()}
    drawn = sum(size[r.doc_id] for r in rows)
    assert 0.7 * sum(size.values()) - 5 * 100 <= drawn <= 0.7 * sum(size.values())
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows) and max(r.epoch for r in rows) <= epochs
    assert mix.columns.count("epoch") == 1


def test_mix_of_odd_rows(spark):
    docs = helpers.odd_documents(spark)
    for some in (docs, docs.limit(0), docs.filter("text is null")):
        mixing.draw_mix(some, mixing.corpus_tree(), mixing.token_estimate(), mixing.WEIGHTS, 0.8).collect()


def test_every_token_is_packed_once(spark):
    docs = helpers.odd_documents(spark)
    rows = packing.pack_documents(docs, packing.byte_tokens(), (64, 256, 1024)).collect()
    pieces = [(p.doc_id, p.start, p.n_tokens) for r in rows for p in r.pieces]
    expected = []
    for r in docs.collect():
        n = len((r.text or "").encode()) + 1
        expected += [(r.doc_id, s, min(1024, n - s)) for s in range(0, n, 1024)]
    key = lambda p: (p[0] is None, p[0] or 0, *p[1:])
    assert sorted(pieces, key=key) == sorted(expected, key=key)
    for r in rows:
        held = sum(p.n_tokens for p in r.pieces)
        assert held == r.n_tokens <= r.length and r.length == min(c for c in (64, 256, 1024) if c >= held)
    assert packing.pack_documents(docs.limit(0), packing.byte_tokens()).count() == 0


def test_packing_wastes_little():
    rng = random.Random(8)
    sizes = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(3000)]
    packed = packing.pack(sizes, (256, 512, 1024))
    assert sorted(i for _, one in packed for i in one) == list(range(len(sizes)))
    assert sum(sizes) / sum(length for length, _ in packed) > 0.99
