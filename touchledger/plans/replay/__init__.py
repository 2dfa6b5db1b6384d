"""End-to-end backfills from source to delivery ledger, and reports on the response log."""
