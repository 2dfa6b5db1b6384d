"""Readers for warehouse tables, CSV exports and SQL queries."""
