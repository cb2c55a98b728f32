"""Column expressions and the small per-row helpers the operators share."""
