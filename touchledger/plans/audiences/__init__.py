"""Identity resolution, reach estimation, and buyer and visitor models."""
