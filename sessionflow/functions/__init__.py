"""Column expressions: time arithmetic, payload validation, ids."""
