"""LLM training data preparation: text extraction, filtering, deduplication, scoring and tokenization."""
