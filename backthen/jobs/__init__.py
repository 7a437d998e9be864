"""Batch jobs that write data. Each is idempotent and safe to restart after an interruption."""
