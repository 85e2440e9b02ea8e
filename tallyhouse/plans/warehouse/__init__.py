"""Build the star schema and keep it up to date."""
