"""Analytics jobs for results, scoring and the audience."""
