"""Restartable Structured Streaming jobs that tolerate duplicate and arbitrarily late rows."""
