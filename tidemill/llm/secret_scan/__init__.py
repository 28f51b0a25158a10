"""Detect passwords, keys and tokens in text using regex patterns and a conditional random field."""

from tidemill.llm.secret_scan.examples import planted_examples
from tidemill.llm.secret_scan.patterns import PATTERNS
from tidemill.llm.secret_scan.scanner import SecretScanner, train_secret_scanner

__all__ = ["PATTERNS", "SecretScanner", "planted_examples", "train_secret_scanner"]
