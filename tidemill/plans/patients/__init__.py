"""Nested patient records: the keyed item store, claims and cohort lookups."""
