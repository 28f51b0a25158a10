"""Load and query medical vocabularies and their concepts."""
