"""Detect and remove duplicate documents and passages."""
