"""Constraint checks on the input data, and reconciliation of derived tables against their input."""
