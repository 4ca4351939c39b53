"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Every operator reads texts in full, treats null
text as empty, and returns an empty result for empty input. Operators that add columns overwrite existing columns of
the same name and preserve all others.
"""
