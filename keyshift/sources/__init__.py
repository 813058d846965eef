"""Sources: databases of keyed tables, source queries, point-in-time reads."""

from keyshift.sources.database import Database
from keyshift.sources.history import (
    HistorySpec, keys_live_at, latest_changes, parse_read_time, snapshot)
from keyshift.sources.query import SourceBatch, run_source_query, unnamed_columns

__all__ = [
    "Database", "HistorySpec", "SourceBatch", "keys_live_at", "latest_changes",
    "parse_read_time", "snapshot", "unnamed_columns",
]
