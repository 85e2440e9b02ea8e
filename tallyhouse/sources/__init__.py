"""Data sources and sinks: extracts, stored tables, staging directories and relational databases."""
