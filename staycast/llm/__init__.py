"""Text corpus preprocessing for language models: filtering, deduplication, redaction, tokenization and packing.

Document tables have ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
