"""Parquet stores on shared storage that support safe job restarts."""
