"""Structured Streaming jobs.

Each job takes a streaming DataFrame from any source and returns a writer for `runner.start`. On
restart, Spark replays the uncommitted micro-batch from the checkpoint. All sinks here are
idempotent, so a replay does not change the output.
"""
