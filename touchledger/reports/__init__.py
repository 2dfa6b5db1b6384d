"""Reports on attributed revenue, delivery and source data quality."""
