"""Near-duplicate detection using a chosen-path set similarity join on word shingles."""

from tidemill.llm.near_duplicates.components import (
    drop_near_duplicates,
    near_duplicate_components,
)
from tidemill.llm.near_duplicates.trees import Forest

__all__ = ["Forest", "drop_near_duplicates", "near_duplicate_components"]
