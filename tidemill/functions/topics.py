"""Wildcard patterns over dotted routing keys such as `kern.critical`."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# `*` matches one segment and `#` matches zero or more. These regexes expect a dot after every segment.
_WILDCARDS = {"*": r"[^.]*+\.", "#": r"(?:.*\.)?"}


def matches_topic(routing_key: Column, pattern: str) -> Column:
    """Check that the entire key matches the pattern. Segments may be empty, but an empty key has no segments."""
    segments = pattern.split(".") if pattern else []
    regex = "".join(
        _WILDCARDS.get(segment, re.escape(segment) + r"\.") for segment in segments
    )
    terminated_key = F.when(routing_key == "", "").otherwise(
        F.concat(routing_key, F.lit("."))
    )
    return terminated_key.rlike(rf"(?s)\A{regex}\z")
