"""Counts of a folder whose files are uploaded again, whatever the reads are."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from sluice.session import run_dir
from sluice.streaming import current_files, sinks

SCHEMA = "path string, modified_at timestamp, file_id long, line string"


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_replaced_files_are_taken_back(spark, batches):
    rng = random.Random(3)
    rows, files = [], {}
    for file_id in range(24):
        path, at = rng.choice(["a", "A", "b", "c"]), dt.datetime(2026, 3, 2, rng.randrange(4))
        lines = [" ".join(rng.choices(["one", "two", "three", "4"], k=3)) for _ in range(rng.randrange(4))]
        rows += [(path, at, file_id, line) for line in lines or [None]]
        files[path] = max(files.get(path, (at, file_id, lines)), (at, file_id, lines))
    rng.shuffle(rows)  # files are cut by the reads, and older versions can come late

    work = run_dir(spark, "current-files")
    for i in range(batches):  # each read is a run of its own, resumed from the checkpoint
        spark.createDataFrame(rows[i::batches], SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{work}/landing")
        sinks.run_to_end(current_files.start(stream, f"{work}/store", f"{work}/checkpoint"))

    count, paths = collections.Counter(), collections.Counter()
    for _, _, lines in files.values():
        words = [w for line in lines for w in line.split() if w.isalpha()]
        count.update(words)
        paths.update(set(words))
    got = {r.word: (r["count"], r.paths) for r in current_files.current_counts(spark, f"{work}/store").collect()}
    assert got == {w: (n, paths[w]) for w, n in count.items()}
