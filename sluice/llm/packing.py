"""Packing documents into training sequences of several permitted lengths.

Each task packs the documents of its own scan partition, ``BLOCK`` pieces at a
time, so nothing is shuffled and memory stays bounded; a block loses at most a
few partly filled sequences.  Within a block the longest pieces go first, each
into the open sequence that it fills best.  When none has room, the length to
open is the one with the least cost a token, given the pieces still to come.
At the end every sequence is cut down to the shortest length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import table_path

#: Permitted sequence lengths of a byte-level model.
LENGTHS = (2048, 4096, 8192, 16384)
BLOCK = 50_000
#: What starting a sequence costs, in tokens.
OPENING = 64

SEQUENCE = ("length int, n_tokens int, "
            "pieces array<struct<doc_id: long, start: long, n_tokens: int>>")


def byte_tokens() -> Column:
    """One token for each UTF-8 byte of the text and one that ends the document."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def cheapest_length(size: int, coming: list[int], lengths: Sequence[int]) -> int:
    """The permitted length that wastes least when a piece of ``size`` opens it.

    ``coming`` holds the sizes of later pieces in ascending order.  The room
    left is filled with the largest of them that fit, up to eight, and the cost
    is the padding that stays plus the cost of opening, for each token held.
    """
    costs = []
    for length in lengths:
        if length >= size:
            room, end = length - size, len(coming)
            for _ in range(8):
                end = bisect_right(coming, room, 0, end) - 1
                if end < 0:
                    break
                room -= coming[end]
            costs.append(((room + OPENING) / (length - room), -length))
    return -min(costs)[1]


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Pack pieces into sequences; returns each one's length and the pieces in it.

    No piece may be longer than the longest length.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    coming = [sizes[i] for i in reversed(order)]
    held: list[list[int]] = []
    free: dict[int, list[int]] = {}  # sequences by the room they have left
    rooms: list[int] = []
    for i in order:
        size = coming.pop()
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            one = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
        else:
            room, one = cheapest_length(size, coming, lengths), len(held)
            held.append([])
        held[one].append(i)
        if room > size:
            if room - size not in free:
                free[room - size] = []
                insort(rooms, room - size)
            free[room - size].append(one)
    ascending = sorted(lengths)
    return [(ascending[bisect_left(ascending, sum(sizes[i] for i in one))], one) for one in held]


def pack_documents(docs: DataFrame, tokens: Column, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Pack every document into sequences of the permitted lengths.

    The result has one row per sequence: its ``length``, the ``n_tokens`` it
    holds and its ``pieces`` (``doc_id``, token offset ``start``, ``n_tokens``).
    Each token of each row is in exactly one piece.  Documents longer than the
    longest length are cut into pieces of that length and a rest.  Null and
    empty texts still have their end token.  Rows without an id are packed with
    a null id, repeated rows once each.  An empty table gives no sequences.
    """
    longest = max(lengths)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(pieces: list[tuple]) -> pd.DataFrame:
            out = [(length, sum(pieces[i][2] for i in one), [pieces[i] for i in one])
                   for length, one in pack([p[2] for p in pieces], lengths)]
            return pd.DataFrame(out, columns=["length", "n_tokens", "pieces"])

        waiting: list[tuple] = []
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for doc_id, n in zip(ids, batch["n"]):
                doc_id = None if doc_id is pd.NA else int(doc_id)
                for start in range(0, int(n), longest):
                    waiting.append((doc_id, start, min(longest, int(n) - start)))
                    if len(waiting) == BLOCK:
                        yield rows(waiting)
                        waiting = []
        if waiting:
            yield rows(waiting)

    return docs.select("doc_id", tokens.alias("n")).mapInPandas(packed, SEQUENCE)


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` as byte-level training sequences."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")), byte_tokens())
