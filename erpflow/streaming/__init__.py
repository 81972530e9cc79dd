"""Structured Streaming versions of the incremental jobs."""

from erpflow.streaming.jobs import cdc_stream_matdoc, changes_per_object_stream

__all__ = ["cdc_stream_matdoc", "changes_per_object_stream"]
