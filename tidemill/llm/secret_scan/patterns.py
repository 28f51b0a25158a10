"""Regex patterns for secrets that are always reported, regardless of model predictions."""

import re

# Maps each secret kind to a regex whose `value` group captures the secret.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{32,})"),
}

_MIN_VALUE_LENGTH = 8


def find_pattern_matches(text: str) -> list[tuple[str, re.Match]]:
    """Return `(kind, match)` for each pattern's leftmost non-overlapping matches that meet the minimum value length."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        (kind, match)
        for kind, match in matches
        if len(match["value"]) >= _MIN_VALUE_LENGTH
    ]
