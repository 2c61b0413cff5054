"""Operators that turn crawled pages and documents into training data for language models.

All operators follow the same conventions. Documents have a ``text`` column and, when rows are compared, an integer
``doc_id``. Null text is treated as an empty string. Operators that add columns overwrite existing columns of the
same name and preserve the rest. Empty input produces an empty result with the usual output schema.
"""
