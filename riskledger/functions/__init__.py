"""Column expressions: features, score bands, risk rules."""
