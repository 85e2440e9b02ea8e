"""Jobs that load rows into the source tables, enforce their constraints and maintain those tables."""
