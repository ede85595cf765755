"""Small document tables and brute-force versions of what operators compute.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, label string, epoch int"

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünïcode wörds äre fïne\n\n", "a b c d e " * 3000, "###", "x\0y",
             "line\r\nline\r\nline", "　wide　", "<p>&amp;</p>"]


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


def documents(spark, texts, first_id=0):
    """A table with extra columns whose names operators also use."""
    rows = [(first_id + i, t, ["en", "de", None][i % 3], "hot" if i % 2 else f"s{i % 5}", len(t or ""), "x", 9)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark):
    """Odd texts, each twice, with a repeated row and rows without an id or anything else."""
    docs = documents(spark, ODD_TEXTS + ODD_TEXTS)
    more = spark.createDataFrame([(0, None, "en", "s0", 0, "x", 9), (None, "no id", None, None, None, None, None),
                                  (None,) * 7], DOCUMENT)
    return docs.union(more)


def shingles(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(texts: dict[int, str], least: int = 85) -> dict[int, int]:
    """Smallest reachable id of every text, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group
