"""Sample contest datasets and helpers for writing and comparing tables."""
