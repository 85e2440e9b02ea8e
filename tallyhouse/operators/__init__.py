"""Schema-agnostic DataFrame operations that have no built-in Spark equivalent."""
