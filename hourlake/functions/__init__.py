"""Column expressions: exact decimal rounding, reading raw text, weather derivations, payload JSON."""
