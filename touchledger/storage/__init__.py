"""Shared folders, checkpoints and Parquet tables with atomic commits."""
