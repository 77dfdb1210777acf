"""Structured Streaming jobs that keep results current as rows arrive.

Spark keeps the aggregation and de-duplication state in the query's
checkpoint; the sinks below are idempotent per micro-batch id, so a batch
replayed after a restart changes nothing.
"""
