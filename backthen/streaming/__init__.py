"""Structured Streaming jobs that incrementally update stored tables.

Each function returns a writer that is ready to start; the caller sets the trigger. A job's
checkpoint is stored inside its output folder to keep the two in sync. No job uses a watermark:
corrections may be backdated by years, and late data is never dropped.

Jobs delete superseded data folders after each batch, so re-read a table for every query while its
stream is running. Use enough partitions that a typical batch leaves most of them untouched.
"""
