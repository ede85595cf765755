"""Cuts against a regular expression, exact round trips, and the index's error bound."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from sluice.llm import infilling
from tests.llm import helpers

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_transform(doc_id, text):
    """The same transformation from tokens as a list of strings."""
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def made_up_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab<PSM> \n\t é日🙂", k=rng.randint(1, 60))) for _ in range(400)]
    return texts + helpers.ODD_TEXTS + ["has <P> inside", " ".join(helpers.prose(rng, 60_000)), "x" * 9000 + " y" * 9000]


def test_equals_plain_transform(spark):
    texts = made_up_texts()
    rows = infilling.transform_documents(helpers.documents(spark, texts)).collect()
    assert sorted(tuple(r) for r in rows if r.doc_id >= 0) == sorted(
        (i, n, form, prefix, middle, output)
        for i, text in enumerate(texts) for n, form, output, prefix, middle in [plain_transform(i, text)])
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_digests_and_round_trip(spark):
    docs = helpers.odd_documents(spark).union(helpers.documents(spark, made_up_texts(), 100))
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    given = sorted((str(r.doc_id), sha(r.text)) for r in docs.collect())
    rows = infilling.transform_documents(docs, digests=True).collect()
    assert sorted((str(r.doc_id), r.restored_sha256) for r in rows) == given
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None and r.doc_id >= 100}
    assert all(r.output_sha256 == sha(plain_transform(r.doc_id, texts[r.doc_id])[2]) for r in rows if r.doc_id in texts)
    assert infilling.transform_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("error", [0, 3, 127])
def test_index_returns_every_offset(error):
    rng = np.random.default_rng(0)
    for steps in (rng.integers(1, 12, 5000), np.repeat([1, 4000], 300), np.array([10 ** 9, 1, 1]), np.array([], dtype=int)):
        offsets = np.concatenate([[0], np.cumsum(steps)])
        index = infilling.fit_rank_index(offsets, error)
        assert [index.offset(i) for i in range(len(offsets))] == offsets.tolist()
        assert np.abs(index.correction).max() <= error
        if error == 127 and len(offsets) > 5000:
            assert len(index.first) < 20  # a few lines predict all offsets


def test_tokens_across_slices(monkeypatch):
    monkeypatch.setattr(infilling, "_AT_ONCE", 7)
    for text in made_up_texts()[:400]:
        sizes = np.cumsum([0] + [len(t.encode()) for t in TOKEN.findall(text)])
        assert infilling.token_ends(text.encode()).tolist() == sizes.tolist()
