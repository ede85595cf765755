"""Web pages in WARC archives: writing with segments and revisits, and reading back.

Each page is a ``response`` record whose block is an HTTP message with a chunked
body, or a ``revisit`` of the page that has the same payload.  Blocks longer
than ``SEGMENT`` bytes go on in ``continuation`` records, so no record is large.
Reading groups continuation records by the id of their first record, orders them
by segment number, checks the total length and undoes the chunked framing.

Records are written by Spark's text writer with the two empty lines that end a
record as its separator, so archives lie on any file system Spark knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import save
from sluice.session import run_dir
from sluice.sources.tables import table_path

SEGMENT = 64 << 10
CHUNK = 8 << 10
END = "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
REVISIT_FROM = 0

_DATE = "2026-03-02T00:00:00Z"
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def to_chunks(body: bytes) -> bytes:
    """Chunked transfer framing of a body."""
    parts = [body[i:i + CHUNK] for i in range(0, len(body), CHUNK)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts] + [b"0\r\n\r\n"])


def from_chunks(framed: bytes) -> bytes:
    """The body inside chunked transfer framing; ends early input with an error."""
    parts, at = [], 0
    while size := _SIZE.match(framed, at):
        n, at = int(size[1], 16), size.end()
        if not n:
            return b"".join(parts)
        if len(framed) < at + n + 2:
            break
        parts.append(framed[at:at + n])
        at += n + 2
    raise ValueError("a chunked body ends too early")


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record without the two empty lines that end it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def records_of(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(content):
        start = content.index(b"\r\n", at) + 2
        end = content.index(b"\r\n\r\n", start - 2) + 2
        fields = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(content, start, end)}
        block = end + 2
        at = block + int(fields["content-length"])
        yield fields, content[block:at]
        if content[at:at + 4] != b"\r\n\r\n":
            raise ValueError("a record doesn't end where its length says")
        at += 4


def _page_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page, url, payload, same, row in batch.astype({"page": "Int64", "same": "Int64"}).itertuples(index=False):
            name = "none" if page is pd.NA else page
            payload = payload or b""
            own = f"<urn:page:{name}:{row}>"
            fields = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": _DATE,
                      "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
                      "Content-Type": "application/http;msgtype=response",
                      "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
            if same is not pd.NA:
                fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{same}>",
                           "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                out.append(record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)))
                continue
            block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
            parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
            for number, part in enumerate(parts, 1):
                if number > 1:
                    fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{row}:{number}>",
                              "WARC-Date": _DATE, "WARC-Segment-Origin-ID": own}
                if len(parts) > 1:
                    fields["WARC-Segment-Number"] = number
                if number == len(parts) > 1:
                    fields["WARC-Segment-Total-Length"] = len(block)
                out.append(record(fields, part))
        yield pd.DataFrame({"value": out})


def write_pages(pages: DataFrame, payload: Column, folder: str) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``) to gzipped archives.

    Among equal payloads of at least ``REVISIT_FROM`` bytes the page with the
    largest id is the response, and the others revisit it.  A null payload is
    empty.  Rows without an id are always responses.
    """
    rows = pages.select(F.col("page_id").alias("page"), "url", F.coalesce(payload, F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    known = rows.filter((F.length("payload") >= REVISIT_FROM) & F.col("page").isNotNull())
    # Written first, so that the join below is one that can split a digest with very many pages.
    twice = save(known.groupBy("digest").agg(F.max("page").alias("same"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"), "warc-repeated")
    rows = rows.join(twice, "digest", "left").select(
        "page", "url", "payload", F.when(F.col("page") < F.col("same"), F.col("same")).alias("same"),
        F.monotonically_increasing_id().alias("row"))
    (rows.mapInPandas(_page_records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for f, block in records_of(gzip.decompress(content)):
                rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]), int(f.get("warc-segment-number", 0)),
                             int(f.get("warc-segment-total-length", 0)), f["warc-type"], f.get("warc-target-uri"),
                             f.get("warc-refers-to"), f.get("warc-payload-digest"), block))
                if len(rows) == 1000:
                    yield pd.DataFrame(rows, columns=_COLUMNS)
                    rows = []
            yield pd.DataFrame(rows, columns=_COLUMNS)


_COLUMNS = ["origin", "number", "total", "type", "url", "refers_to", "digest", "block"]
_RECORD = "origin string, number int, total long, type string, url string, refers_to string, digest string, block binary"


def _payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Undo HTTP framing and check each payload against its digest."""
    for batch in batches:
        out = []
        for origin, total, kind, url, refers_to, digest, blocks in batch.itertuples(index=False):
            block = b"".join(blocks)
            if total and len(block) != total:
                raise ValueError(f"the segments of {origin} have {len(block)} bytes, not {total}")
            head, _, body = block.partition(b"\r\n\r\n")
            fields = {k.lower(): v for k, v in _FIELD.findall(head + b"\r\n")}
            if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
                body = from_chunks(body)
            stated = digest.removeprefix("sha1:")
            size = len(body) if kind == "response" else int(fields[b"content-length"])
            if kind == "response" and sha1_base32(body) != stated:
                raise ValueError(f"the payload of {origin} doesn't match its digest")
            out.append((origin, kind, url, refers_to, size, stated, body if kind == "response" else None))
        yield pd.DataFrame(out, columns=["record_id", "record_type", "url", "refers_to", "payload_bytes",
                                         "payload_digest", "payload"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The responses and revisits in the archives of ``folder``, with whole payloads.

    Only segmented records are shuffled.  A missing segment, a wrong length and
    a wrong digest raise an error.
    """
    found = spark.read.format("binaryFile").load(folder).filter("length > 0").select("content").mapInPandas(
        _parsed, _RECORD)
    single = found.filter("number = 0").select("origin", "total", "type", "url", "refers_to", "digest",
                                               F.array("block").alias("blocks"))
    joined = found.filter("number > 0").groupBy("origin").agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "type", "url", "digest", "block")))
        .alias("parts"))
    joined = joined.select("origin", "total", F.col("parts")[0]["type"].alias("type"), F.col("parts")[0]["url"].alias("url"),
                           F.lit(None).cast("string").alias("refers_to"), F.col("parts")[0]["digest"].alias("digest"),
                           F.col("parts.block").alias("blocks"))
    return single.union(joined).mapInPandas(_payloads, (
        "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all ``pages`` and list every page as its record says."""
    folder = f"{run_dir(spark, 'warc')}/archives"
    write_pages(spark.read.parquet(table_path(base_dir, "pages")), F.col("html").cast("binary"), folder)

    def page(name: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({name}, 'page:(-?[0-9]+)', 1) as long)")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
