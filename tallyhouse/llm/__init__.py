"""LLM training data preparation: extract, filter, deduplicate, redact, mix and pack.

This package uses the library's shared helpers, but the rest of the library does not import it.
"""
