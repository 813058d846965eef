"""Streaming jobs: feeds applied continuously as bulk-change jobs, one per micro-batch."""

from keyshift.streaming.apply import run_stream

__all__ = ["run_stream"]
