"""Text corpus preprocessing for language model training: tokenization, deduplication and filtering."""
