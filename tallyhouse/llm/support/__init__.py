"""Shared utilities for corpus operators: session setup, column expressions, selective joins, tiling and hashing."""
