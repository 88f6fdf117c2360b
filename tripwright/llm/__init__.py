"""Operators for preparing language-model training data: deduplication, packing,
tokenizing, scoring, search over embeddings, language and licence detection."""
