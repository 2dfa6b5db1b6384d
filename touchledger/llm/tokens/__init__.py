"""Counting tokens, encoding texts and storing token ids."""
