"""Incremental loads and snapshots driven by Structured Streaming."""

from tablewright.streaming.arrivals import catch_up, read_arrivals
from tablewright.streaming.sinks import append_to, snapshot_to, summarize_to, upsert_to

__all__ = [
    "append_to",
    "catch_up",
    "read_arrivals",
    "snapshot_to",
    "summarize_to",
    "upsert_to",
]
