"""Batch jobs over archived broker messages: validation, log search and record upserts."""
