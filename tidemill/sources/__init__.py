"""Readers and writers: tables, stored files, delimited text, exports and databases."""
