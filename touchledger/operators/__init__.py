"""DataFrame transformations for attribution and event building, with shared helpers for handling data skew."""
