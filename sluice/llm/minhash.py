"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of distinct five-word shingles meet
``100 * intersection >= least * union``, with 85 as the usual ``least``; linked
documents, directly or through others, form a group.  The work goes from cheap to dear:

1. Each text is read once and reduced to 224 minima.  Rows of minima form
   bands (32 of seven at 85), and the low four bits of every minimum are packed
   into a 112-byte signature.  Texts with equal shingle sets go on as one.
2. Texts that share a band join its smallest id, which costs one row per text
   and band, never a row per pair.  The connected clumps hold every candidate.
   A pair at the threshold misses all bands with probability under 2e-5.
3. Inside clumps the packed signatures give a collision-corrected estimate of
   the similarity by counting equal bits; pairs that may reach the threshold
   are confirmed on their full shingle sets.

A clump of more than ``CELL`` texts is never handled by one task.  Its members
are first held against its most typical text, one comparison each.  Only those
that this leaves unlinked are then compared with the others, in cells of
``CELL`` by ``CELL`` texts spread over the cluster; a cell returns at most one
link per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.shingles import mix, shingle_set
from sluice.llm.storage import save
from sluice.sources.tables import table_path

LEAST, OF = 85, 100
MISSED = 2e-5
BITS = 4
CELL = 256
#: Estimates this far under the threshold are over five standard errors away from it.
MARGIN = 0.2

_HASHES = 224
_DRAW = np.random.default_rng(20).integers(0, 1 << 32, size=(3, _HASHES), dtype=np.uint64)
_TIMES = (_DRAW[0] | np.uint64(1)).astype(np.uint32)
_PLUS = _DRAW[1].astype(np.uint32)
_FOLD = mix(_DRAW[2]) | np.uint64(1)

SKETCH = ("doc_id long, n_shingles long, key_a long, key_b long, "
          "bands array<long>, signature binary")


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 224 hash functions over a shingle set."""
    low = np.full(_HASHES, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        part = values[at:at + 2048, None] * _TIMES + _PLUS
        np.minimum(low, part.min(axis=0), out=low)
    return low


def band_rows(least: int) -> int:
    """The most minima a band can have for pairs at the threshold to share one all but surely."""
    return max((rows for rows in range(1, 17) if (1 - (least / OF) ** rows) ** (_HASHES // rows) < MISSED), default=1)


def band_keys(low: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` minima; equal minima in a band give equal keys."""
    bands = _HASHES // rows
    sums = (low.astype(np.uint64) * _FOLD)[:bands * rows].reshape(bands, rows).sum(axis=1)
    return mix(sums + np.arange(bands, dtype=np.uint64)).view(np.int64)


def pack(low: np.ndarray) -> bytes:
    """The low four bits of every minimum, two to a byte."""
    bits = (low & np.uint32((1 << BITS) - 1)).astype(np.uint8)
    return (bits[::2] << BITS | bits[1::2]).tobytes()


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for chance matches."""
    apart = others ^ one
    same = (apart >> BITS == 0).sum(axis=1) + (apart & 15 == 0).sum(axis=1)
    chance = 1 / (1 << BITS)
    return (same / _HASHES - chance) / (1 - chance)


def linked(a: np.ndarray, b: np.ndarray, least: int) -> tuple[bool, float]:
    """Whether two shingle sets reach the threshold, and their Jaccard distance."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - both
    return OF * both >= least * union, 1 - both / union


def _sketch(batches: Iterator[pd.DataFrame], band: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            s = shingle_set(text)
            if len(s):
                low = minima(s)
                key = np.array([s.sum(), mix(s).sum()], dtype=np.uint64).view(np.int64)
                rows.append((doc_id, len(s), int(key[0]), int(key[1]), band_keys(low, band), pack(low)))
            else:
                rows.append((doc_id, 0, 0, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "key_a", "key_b", "bands", "signature"])


def _against_center(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    known: tuple[int, np.ndarray] | None = None
    for batch in batches:
        rows = []
        for clump, node, center, text, center_text in batch.itertuples(index=False):
            if known is None or known[0] != center:
                known = (center, shingle_set(center_text))
            rows.append((clump, node, center, *linked(shingle_set(text), known[1], least)))
        yield pd.DataFrame(rows, columns=["clump", "node", "center", "linked", "apart"])


def _links_of(cell: list[tuple], least: int) -> list[tuple[int, int]]:
    """Links that join the texts of one cell, at most one less than its texts.

    Rows are (node, side, joined, apart, text, signature).  Side 1 is compared
    with every row, side 0 only with side 1.  Rows already linked to the
    clump's most typical text count as joined.  Distances from that text rule
    out pairs by the triangle inequality.
    """
    cell.sort(key=lambda row: (-row[1], row[0]))
    nodes = [row[0] for row in cell]
    signatures = np.frombuffer(b"".join(row[5] for row in cell), dtype=np.uint8).reshape(len(cell), -1)
    apart = np.array([row[3] for row in cell])
    first = next((i for i, row in enumerate(cell) if row[2]), 0)
    group = np.array([first if row[2] else i for i, row in enumerate(cell)])
    sets: dict[int, np.ndarray] = {}
    found = []
    for i, row in enumerate(cell):
        if not row[1]:
            break
        near = estimate(signatures[i], signatures) >= least / OF - MARGIN
        near &= (np.abs(apart - apart[i]) <= 1 - least / OF + 1e-9) & (group != group[i])
        near[:i] = False
        for j in np.flatnonzero(near):
            if group[i] == group[j]:
                continue
            for k in (i, j):
                if k not in sets:
                    sets[k] = shingle_set(cell[k][4])
            if linked(sets[i], sets[j], least)[0]:
                found.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return found


def _cells(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Handle rows that arrive sorted by cell, one cell in memory at a time."""
    key, rows = None, []
    for batch in batches:
        found = []
        for cell, *row in batch.itertuples(index=False):
            if cell != key and rows:
                found += _links_of(rows, least)
                rows = []
            key = cell
            rows.append(tuple(row))
        yield pd.DataFrame(found, columns=["high", "low"], dtype="int64")
    if rows:
        yield pd.DataFrame(_links_of(rows, least), columns=["high", "low"], dtype="int64")


def near_duplicates(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Group the near-duplicates among the rows of ``docs``.

    ``least`` is the similarity in hundredths from which two texts are linked.

    ``docs`` needs an integer ``doc_id`` and a ``text``; other columns are
    ignored.  The result has one row per input row: ``doc_id``, ``n_shingles``
    (size of the shingle set), ``component_id`` (smallest id in the group,
    the row's own when it is alone) and ``kept`` (true for that smallest id).

    Null and empty texts, and texts without a word, have no shingles and are
    linked with nothing.  Rows that share an id count as one document.  A row
    without an id is never grouped: its ``component_id`` is null and it is
    kept.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    band = band_rows(least)
    sketches = save(docs.mapInPandas(lambda batches: _sketch(batches, band), SKETCH), "near-sketches")
    with_set = sketches.filter("n_shingles > 0 and doc_id is not null")
    copies = save(with_set.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node")), "near-copies")
    texts = with_set.withColumnRenamed("doc_id", "node").join(copies, ["key_a", "key_b", "node"])
    texts = texts.dropDuplicates(["node"]).select("node", "bands", "signature")

    banded = texts.select("node", F.explode("bands").alias("band"))
    shared = save(banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n"))
                  .filter("n > 1"), "near-bands")
    stars = save(banded.join(shared, "band").groupBy("node", "first").agg(F.sum("n").alias("n")), "near-stars")
    clumps = save(connected_components(stars.select("node", "first")).withColumnRenamed("component", "clump"),
                  "near-clumps")
    sizes = clumps.groupBy("clump").agg(F.count("*").alias("size"))
    sizes = save(sizes, "near-sizes")

    members = clumps.join(sizes, "clump").join(texts.select("node", "signature"), "node")
    members = save(members.join(docs.select(F.col("doc_id").alias("node"), "text").dropDuplicates(["node"]), "node"),
                   "near-members")
    small = members.filter(F.col("size") <= CELL).select(
        F.struct("clump", F.lit(0).alias("left"), F.lit(0).alias("right")).alias("cell"),
        "node", F.lit(1).alias("side"), F.lit(False).alias("joined"), F.lit(0.0).alias("apart"), "text", "signature")

    large = members.filter(F.col("size") > CELL)
    typical = (stars.groupBy("node").agg(F.sum("n").alias("n")).join(large.select("node", "clump"), "node")
               .groupBy("clump").agg(F.max(F.struct("n", (-F.col("node")).alias("node"))).alias("top"))
               .select((-F.col("top.node")).alias("center"), "clump"))
    typical = save(typical.join(large.select(F.col("node").alias("center"), F.col("text").alias("center_text")),
                                "center"), "near-centers")
    held = save(large.join(typical, "clump").select("clump", "node", "center", "text", "center_text")
                .mapInPandas(lambda batches: _against_center(batches, least),
                             "clump long, node long, center long, linked boolean, apart double"),
                "near-held")
    loose = held.groupBy("clump").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("loose"))
    loose = save(loose.filter("loose > 0").select(
        "clump", F.ceil(F.col("members") / CELL).cast("int").alias("rights"),
        F.ceil(F.col("loose") / CELL).cast("int").alias("lefts")), "near-loose")
    open_rows = (held.join(loose, "clump").join(members.select("node", "text", "signature"), "node")
                 .withColumn("right", F.pmod(F.xxhash64("node"), F.col("rights")).cast("int"))
                 .withColumn("left", F.pmod(F.xxhash64("node", F.lit(1)), F.col("lefts")).cast("int")))
    columns = ["node", "side", F.col("linked").alias("joined"), "apart", "text", "signature"]
    as_right = open_rows.select("*", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("block"),
                                F.lit(0).alias("side")).select(
        F.struct("clump", F.col("block").alias("left"), "right").alias("cell"), *columns)
    as_left = open_rows.filter(~F.col("linked")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("block"), F.lit(1).alias("side")).select(
        F.struct("clump", "left", F.col("block").alias("right")).alias("cell"), *columns)

    cells = small.union(as_right).union(as_left).withColumn("cell", F.xxhash64("cell"))
    confirmed = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(
        lambda batches: _cells(batches, least), "high long, low long")
    confirmed = confirmed.union(held.filter("linked").select("node", "center"))
    groups = connected_components(save(confirmed, "near-links"))

    labels = save(copies.join(groups, "node", "left")
                  .select("key_a", "key_b", F.coalesce("component", "node").alias("component_id")), "near-labels")
    result = sketches.join(labels, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    result = result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole texts of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))


def drop_near_duplicates(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group left.

    The smallest id stays.  Rows without an id or without words stay too.
    """
    gone = near_duplicates(docs, least).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(save(gone, "near-gone"), "doc_id", "left_anti").select(docs.columns)
