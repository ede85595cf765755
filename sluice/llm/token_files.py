"""Token ids of documents in seekable Zstandard files.

A file holds one independent frame per document, its ids as little-endian
unsigned 32-bit integers, and ends in a seek table: id, offset, length, number
of tokens and CRC-32 of every frame.  A reader takes the table from the end and
decompresses only the documents it wants.

Spark's text writer puts the bytes on any file system it knows and commits
whole files, so a lost executor leaves nothing half-written.  It adds a
separator after each row; the one chosen here is an empty skippable frame, so
``zstd -d`` reads the files too.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import save
from sluice.session import run_dir
from sluice.sources.tables import table_path

END_ID = 2
SEPARATOR = "P*M\x18\x00\x00\x00\x00"  # magic number and length 0 of a skippable frame
TABLE_MAGIC = b"Q*M\x18"
ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "u1"), ("offset", "<u8"), ("size", "<u4"), ("tokens", "<u4"),
                  ("crc", "<u4")])
#: Bytes of compressed frames that are handed to Spark as one row.
ROW_BYTES = 4 << 20
CACHED_WORDS = 600_000
#: Texts are cut into words so many characters at a time, or one long text alone.
AT_ONCE = 1_000_000

_SINGLE = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer splits a text before every single space between two other
    characters, so the parts can be encoded apart and put together again.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.spaced[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("\u0120")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}  # ids of a part with the space before it
        self.odd: set[str] = set()  # parts whose spaces touch other white space

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, joined where the space in front tells them apart."""
        plain = [p for p in parts if " " not in p and p not in self.odd]
        groups = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        for group, ids in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
            starts = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(group, (data[a:b] for a, b in zip(starts, starts[1:]))))
        others = list(set(parts).difference(plain))
        self.known.update(zip(others, (ids.tobytes() for ids in self._ids([" " + p for p in others]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        cut = [text.split(" ") for text in texts]
        new = set().union(*cut).difference(self.known)
        self.odd.update(p for p in new if not p or p[0].isspace() or p[-1].isspace())
        for i, parts in enumerate(cut):
            if not self.odd.isdisjoint(parts):
                cut[i] = _SINGLE.split(texts[i])
                new.update(cut[i])
        self._learn(list(new.difference(self.known)))
        starts = self._ids([parts[0] for parts in cut])
        return [first.tobytes() + b"".join(map(self.known.__getitem__, parts[1:])) for first, parts in zip(starts, cut)]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, which outlives a task with the words it knows."""
    return Encoder(tokenizer_json)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > AT_ONCE:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    yield some


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every ``text`` of ``docs`` and write the files in ascending order of ``doc_id``.

    ``end_id`` follows each document; null and empty texts have only that.
    Rows without an id come first; rows that share an id are ordered by text.
    """
    def framed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        encoder, packer = shared_encoder(tokenizer_json), zstandard.ZstdCompressor(level=1)
        end, table, row, offset = struct.pack("<I", end_id), [], [], 0
        size = 0
        for batch in batches:
            texts = (ids for some in _slices([t or "" for t in batch["text"]]) for ids in encoder.encode(some))
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), texts):
                ids += end
                frame = packer.compress(ids)
                no_id = doc_id is pd.NA
                table.append((0 if no_id else doc_id, no_id, offset + size, len(frame), len(ids) // 4, zlib.crc32(ids)))
                row.append(frame)
                size += len(frame)
                if size >= ROW_BYTES:
                    yield pd.DataFrame({"value": [b"".join(row)]})
                    offset, size, row = offset + size + len(SEPARATOR), 0, []
        if table:
            entries = np.array(table, dtype=ENTRY).tobytes()
            tail = TABLE_MAGIC + struct.pack("<I", len(entries) + 4) + entries + struct.pack("<I", len(table))
            yield pd.DataFrame({"value": [b"".join(row) + tail]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInPandas(framed, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR).text(folder))


def seek_table(content: bytes) -> np.ndarray:
    """The entries at the end of a file."""
    end = len(content) - len(SEPARATOR)
    (count,) = struct.unpack_from("<I", content, end - 4)
    return np.frombuffer(content, dtype=ENTRY, count=count, offset=end - 4 - count * ENTRY.itemsize)


def read_tokens(spark: SparkSession, folder: str, doc_ids: set[int] | None = None) -> DataFrame:
    """Read documents back, all or only those wanted.

    The result has ``doc_id``, ``file`` (number of the file in id order),
    ``before`` (tokens in front of the document in its file), ``n_tokens`` and
    ``ids`` (bytes).  Frames of other documents aren't decompressed.  A frame
    that doesn't match its checksum raises an error.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                table = seek_table(content)
                before = np.cumsum(table["tokens"], dtype=np.int64) - table["tokens"]
                wanted = np.arange(len(table)) if doc_ids is None else np.flatnonzero(
                    np.isin(table["doc_id"], list(doc_ids)) & (table["no_id"] == 0))
                for some in np.array_split(wanted, len(wanted) // 1000 + 1):
                    ids = []
                    for doc_id, _, offset, size, tokens, crc in table[some].tolist():
                        found = unpacker.decompress(content[offset:offset + size], max_output_size=4 * tokens)
                        if zlib.crc32(found) != crc:
                            raise ValueError(f"document {doc_id} in file {file} doesn't match its checksum")
                        ids.append(found)
                    part = table[some]
                    yield pd.DataFrame({"doc_id": pd.Series(part["doc_id"], dtype="Int64").mask(part["no_id"] == 1),
                                        "file": file, "before": before[some], "n_tokens": part["tokens"].astype("i8"),
                                        "ids": ids})

    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content")
    return files.mapInPandas(documents, "doc_id long, file long, before long, n_tokens long, ids binary")


def token_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in the files of ``folder``.

    The columns are ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``.
    """
    found = save(read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-places")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = save(files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first")), "token-files")
    # The broadcast side has one row for each file.
    return found.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all ``documents`` to files and list them as read back.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file; the
    default is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    folder = f"{run_dir(spark, 'tokens')}/files"
    write_tokens(spark.read.parquet(table_path(base_dir, "documents")), folder, model)
    return token_starts(spark, folder)
