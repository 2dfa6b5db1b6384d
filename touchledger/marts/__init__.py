"""Data mart tables and exports that are updated incrementally with each load."""
