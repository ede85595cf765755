"""Structured Streaming versions of the router and the counts.

Streams read a folder of message or line files (a broker topic exposes the
same columns).  Sinks are checkpointed: a Parquet file sink for append
output, or per-batch folders written idempotently by ``foreachBatch`` for
update output, so a restart from the checkpoint neither loses nor repeats
rows.
"""
