"""Counters of running streams, reported after every micro-batch."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from sluice.functions import tokens


def count_lines(lines: DataFrame, name: str = "word_count", line: str = "line") -> DataFrame:
    """``lines`` unchanged, with all and blank ones counted on their way as the metric ``name``."""
    return lines.observe(name, F.count(F.lit(1)).alias("lines"), F.count_if(tokens.is_blank(line)).alias("emptyLines"))


class CounterListener(StreamingQueryListener):
    """Hands observed metrics to ``report(name, batch_id, counters)`` while streams run.

    Register it with ``spark.streams.addListener``.
    """

    def __init__(self, report: Callable[[str, int, dict[str, int]], None]) -> None:
        self.report = report
        self.ended: dict[str, threading.Event] = {}

    def _end(self, run_id) -> threading.Event:
        return self.ended.setdefault(str(run_id), threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for name, row in event.progress.observedMetrics.items():
            self.report(name, event.progress.batchId, row.asDict())

    def onQueryTerminated(self, event) -> None:
        self._end(event.runId).set()

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> bool:
        """Wait until all reports of a stopped ``query`` have arrived."""
        return self._end(query.runId).wait(seconds)
