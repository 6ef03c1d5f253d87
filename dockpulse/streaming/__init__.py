"""Structured Streaming jobs over the landed message log.

Sources read the log folder as an unbounded stream of envelopes; jobs reuse
the batch transforms (decoding, windows, formatting) and add watermarks,
stateful deduplication and idempotent ``foreachBatch`` sinks.
"""
