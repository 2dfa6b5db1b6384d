"""Streaming jobs that use static tables as their source."""
