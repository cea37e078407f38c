"""Structured Streaming jobs that keep flight states current as rows arrive."""

from ontime.streaming.flights import (
    LatestResult,
    flight_stream,
    prefer_rocksdb,
    read_latest,
    read_daily_windows,
    start_daily_windows,
    start_quarantine,
    start_state,
)

__all__ = [
    "LatestResult",
    "flight_stream",
    "prefer_rocksdb",
    "read_latest",
    "read_daily_windows",
    "start_daily_windows",
    "start_quarantine",
    "start_state",
]
