"""Column expressions: message decoding, feature derivation and the scorer."""
