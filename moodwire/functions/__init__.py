"""Column expressions that use only built-in Spark functions and need no Python worker."""
