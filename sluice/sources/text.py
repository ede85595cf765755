"""Text inputs: files of lines, and catalogued lines selected by path glob."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of the text files matching a file-system glob, blank lines kept.

    One row per line, column ``line``; LF, CRLF and CR all end a line.
    """
    return spark.read.text(glob).withColumnRenamed("value", "line")


def read_lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``, as a stream (column ``line``)."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).withColumnRenamed("value", "line")


def glob_to_regex(glob: str) -> str:
    """Translate a path glob to an anchored Java regular expression.

    ``*`` matches any run of characters except ``/``, ``?`` one such
    character, and ``[...]`` a character class (``[!...]`` negated).  All
    other characters match themselves, case-sensitively.
    """
    out, i, n = [], 0, len(glob)
    while i < n:
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 2 if i + 1 < n and glob[i + 1] in "!^" else i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                if body[:1] in ("!", "^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return r"\A" + "".join(out) + r"\z"


def lines_by_glob(files: DataFrame, lines: DataFrame, glob: str) -> DataFrame:
    """Lines of the catalogued files whose whole path matches ``glob``.

    ``files`` has ``file_id, path``; ``lines`` has ``file_id, line_no,
    line``.  The path filter runs on the file catalogue, whose matching ids
    then select lines with a semi-join, so only the catalogue is scanned for
    the glob.  A path uploaded twice yields the lines of both files.
    """
    matching = files.filter(F.col("path").rlike(glob_to_regex(glob))).select("file_id", "path")
    return (lines.join(matching, "file_id", "inner")
            .select("path", "file_id", "line_no", "line"))
