"""A table of distinct messages, kept up to date from a topic that repeats itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluice.sources import messages
from sluice.streaming import sinks


def start(stream: DataFrame, folder: str, checkpoint: str, key: Sequence[str] = messages.MESSAGE_KEY,
          trigger: dict | None = None) -> StreamingQuery:
    """Append every message's first delivery to the Parquet table in ``folder``.

    Streams that must not see redeliveries can follow that folder
    (:func:`sluice.sources.messages.read_stream`).  What a message once said
    there never changes, and a micro-batch that runs again adds nothing.
    """
    schema = stream.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.schema(schema).parquet(folder)
        first = messages.first_deliveries(batch, key)
        messages.unseen(first, stored, key, "publish_time").write.mode("append").parquet(folder)

    # The folder must exist before its first files do.
    stream.sparkSession.createDataFrame([], schema).write.mode("append").parquet(folder)
    return sinks.start_batches(stream, write, checkpoint, trigger)
