"""Models of viewer scoring, participant preferences and retention."""
