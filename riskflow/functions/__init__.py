"""Column expressions: no reads, no shuffles and no actions."""
