"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing, packing, archiving.

Each operator takes and returns DataFrames; ``queries`` applies them to the corpus tables. Operators that add columns
overwrite input columns of the same name and preserve all others.
"""
