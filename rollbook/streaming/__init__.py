"""Structured Streaming jobs that keep stored tables up to date.

Each job returns a `DataStreamWriter` with its sink and checkpoint configured, so the caller only
sets a trigger and starts it. The checkpoint is stored in the table's directory. Writes are
idempotent: a batch replayed after a restart replaces its earlier output, so no rows are lost or
duplicated. There are no watermarks, because roll records must be processed however late they arrive.
"""
