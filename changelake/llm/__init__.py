"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text`` columns. Those that add
columns overwrite existing columns of the same name and pass all others through.
"""
