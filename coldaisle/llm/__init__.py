"""Text corpus preparation for LLMs: archives, filtering, deduplication and tokenization.

Nothing else in the library imports this package.
"""
