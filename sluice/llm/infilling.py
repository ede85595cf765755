"""Fill-in-the-middle training texts.

Part of the documents have their middle moved to the end, so that a model
learns to fill gaps.  Cuts fall between tokens: a word with the white space
before it, or white space at the end.  Where token number ``i`` ends comes
from a learned index over the whole text: straight lines predict the offset
from the number, and one stored byte per token corrects the prediction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percentage of texts to transform, and of these, percentage that start with the suffix.
TRANSFORMED, SUFFIX_FIRST = 50, 80
#: No predicted offset is farther off than this, so corrections fit one signed byte.
ERROR = 127

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Text is searched for token ends in slices of this many bytes.
_AT_ONCE = 1 << 22


def token_ends(data: bytes) -> np.ndarray:
    """Where each token of a UTF-8 text ends, in bytes; the first entry is 0.

    A token ends behind a word, and at the end of the text.
    """
    found, raw = [np.zeros(1, dtype=np.int64)], np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(raw), _AT_ONCE):
        space = _SPACE[raw[at:at + _AT_ONCE + 1]]
        found.append(np.flatnonzero(space[1:] & ~space[:-1]) + (at + 1))
    if len(raw):
        found.append(np.array([len(raw)]))
    return np.concatenate(found)


@dataclass
class RankIndex:
    """Sorted offsets as line segments plus one correction for each offset.

    Segment ``s`` covers the ranks from ``first[s]`` and predicts
    ``start[s] + slope[s] * (rank - first[s])``.
    """

    first: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    correction: np.ndarray

    def predict(self, rank: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, rank, side="right") - 1
        return np.rint(self.start[segment] + self.slope[segment] * (rank - self.first[segment])).astype(np.int64)

    def offset(self, rank: int) -> int:
        """The exact offset of one rank."""
        return int(self.predict(np.array([rank]))[0]) + int(self.correction[rank])


def fit_rank_index(offsets: np.ndarray, error: int = ERROR) -> RankIndex:
    """Fit segments to all ``offsets`` so that each is within ``error`` of its line.

    A segment joins its first and last offset.  One with a larger error is
    halved, until all fit; two neighbouring offsets always do.
    """
    todo, segments = [(0, len(offsets))], []
    correction = np.empty(len(offsets), dtype=np.int8)
    while todo:
        first, end = todo.pop()
        part = offsets[first:end]
        slope = (part[-1] - part[0]) / max(1, len(part) - 1)
        off = part - np.rint(part[0] + slope * np.arange(len(part))).astype(np.int64)
        if max(off.max(), -off.min()) <= error:
            segments.append((first, part[0], slope))
            correction[first:end] = off
        else:
            half = (first + end) // 2
            todo += [(half, end), (first, half)]
    first, start, slope = zip(*segments)
    return RankIndex(np.array(first), np.array(start), np.array(slope), correction)


def fill_in_middle(text: str | None, doc_id: int | None, seed: int = SEED) -> tuple[int, str, str, int | None, int | None]:
    """Number of tokens, form, output, and characters of prefix and middle of one document.

    Four numbers from a hash of the id choose the two cuts and the form:
    ``spm`` starts with the suffix, ``psm`` with the prefix, and ``plain`` is
    the text itself.  Empty texts and those that hold a marker stay plain.
    """
    text = text or ""
    data = text.encode("utf-8")
    ends = token_ends(data)
    n = len(ends) - 1
    name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, change, order = (int(name[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= TRANSFORMED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", text, None, None
    index = fit_rank_index(ends)
    low, high = sorted(index.offset(cut % (n + 1)) for cut in (one, two))
    prefix, middle, suffix = (part.decode("utf-8") for part in (data[:low], data[low:high], data[high:]))
    if order % 100 < SUFFIX_FIRST:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, output, len(prefix), len(middle)


def restore(output: str, form: str) -> str:
    """The text that an output was made from."""
    if form == "plain":
        return output
    marks = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    one, _, rest = output.removeprefix(marks[0]).partition(marks[1])
    other, _, middle = rest.partition(MIDDLE)
    return other + middle + one if form == "spm" else one + middle + other


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def transform_documents(docs: DataFrame, digests: bool = False, seed: int = SEED) -> DataFrame:
    """Fill-in-the-middle texts of all ``docs``, without a shuffle.

    The result has one row per row of ``docs``: ``doc_id``, ``n`` (tokens),
    ``form`` (``spm``, ``psm`` or ``plain``), ``prefix_chars`` and
    ``middle_chars`` (null if plain), and ``output``.  With ``digests`` the
    text gives way to ``output_sha256`` and ``restored_sha256``, the hash of the
    text taken back from the output.  A null text counts as empty.  Rows that share an id
    are cut by the same numbers; rows without one share theirs too.
    """
    results = ["output_sha256", "restored_sha256"] if digests else ["output"]

    def transformed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_id = None if doc_id is pd.NA else doc_id
                n, form, output, prefix, middle = fill_in_middle(text, doc_id, seed)
                made = (_sha256(output), _sha256(restore(output, form))) if digests else (output,)
                rows.append((doc_id, n, form, prefix, middle, *made))
            frame = pd.DataFrame(rows, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", *results])
            yield frame.astype({"doc_id": "Int64", "n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    texts = ", ".join(f"{name} string" for name in results)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        transformed, f"doc_id long, n long, form string, prefix_chars long, middle_chars long, {texts}")


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the fill-in-the-middle texts of all ``documents``."""
    return transform_documents(spark.read.parquet(table_path(base_dir, "documents")), digests=True)
