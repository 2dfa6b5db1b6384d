"""Corpus screening for toxic language, personal data (PII) and benchmark contamination."""
