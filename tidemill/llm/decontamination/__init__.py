"""Benchmark decontamination: detect and remove training documents that contain benchmark items."""

from tidemill.llm.decontamination.items import split_items
from tidemill.llm.decontamination.leaks import (
    Sensitivity,
    drop_contaminated,
    find_leaks,
)

__all__ = ["Sensitivity", "drop_contaminated", "find_leaks", "split_items"]
