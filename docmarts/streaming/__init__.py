"""Structured Streaming jobs over arriving raw documents.

Streams are micro-batches handled with ``foreachBatch``.  Every write a batch
makes is idempotent for its batch id, so a batch re-run after a stop or an
executor loss leaves the same tables; progress lives in the stream's
checkpoint.  Dedup follows source order (lowest ``_seq``) whatever the
arrival order, which the built-in first-arrival dedup cannot do.
"""
