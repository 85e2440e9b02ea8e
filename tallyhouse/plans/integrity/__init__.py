"""Voting fraud detection and audit jobs."""
