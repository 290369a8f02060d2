"""Readers for the speed feed (both header dialects) and the segment map."""

from roadpulse.sources.feeds import (
    RAW_SCHEMAS,
    canonical_readings,
    detect_dialect,
    read_feed,
    read_raw_feed,
)
from roadpulse.sources.segments import map_duplicate_ids, map_release_diff, read_segment_map, segment_map_release
from roadpulse.sources.tables import table_path, load_table

__all__ = [
    "RAW_SCHEMAS",
    "canonical_readings",
    "detect_dialect",
    "read_feed",
    "read_raw_feed",
    "segment_map_release",
    "read_segment_map",
    "map_duplicate_ids",
    "map_release_diff",
    "table_path",
    "load_table",
]
