"""Structured Streaming versions of the request and event jobs.

Each job takes a streaming DataFrame (any source: files, Kafka, ...),
writes to a checkpointed sink and returns the running query. The file
sinks commit each micro-batch through their metadata log, so a restart
from the same checkpoint neither loses nor repeats output rows.
"""
