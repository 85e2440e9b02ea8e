"""Operators that prepare training data for language models: search, deduplication, scoring, mixing and encoding.

Nothing else in the library depends on this subpackage. `queries` applies each operator to a directory of tables.
"""
