"""Reshape vote totals for the wide-row and document stores, and query those stores."""
