"""Corpus preprocessing for language model training: filtering, deduplication, redaction and sequence packing.

Operators take DataFrames with a `text` column. Unless documented otherwise, they return every input row,
including duplicates, and add result columns that overwrite input columns of the same name. Null text is
treated as empty, long text is never truncated, and an empty input DataFrame produces an empty result.
"""
