"""Rebuild the current state of key-value, wide-column, document and row stores from their write log.

Instead of replaying a key's writes sequentially, each job finds the last write that resets the key
and aggregates the writes after it, so hot keys parallelize as well as any other key.
"""
