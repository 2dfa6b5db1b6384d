"""Data mart tables and exports."""
