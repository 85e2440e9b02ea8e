"""Standard reports on demographics, home-county votes and income, computed from the source or the warehouse."""
