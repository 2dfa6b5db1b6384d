"""Data quality audits of the warehouse, the purchase feed and the request log."""
