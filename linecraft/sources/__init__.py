"""Readers that turn raw lines into typed records, and result sinks."""

from linecraft.sources.records import (
    Scan, classify_activity, classify_catalog, classify_ratings,
    scan_activity, scan_catalog, scan_ratings,
)
from linecraft.sources.text import read_text_lines, source_collection, text_lines

__all__ = [
    "Scan", "classify_activity", "classify_catalog", "classify_ratings",
    "read_text_lines", "scan_activity", "scan_ratings",
    "source_collection", "text_lines",
]
