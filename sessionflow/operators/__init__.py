"""Relational building blocks: the batch sessionizer, quantiles, metrics."""
