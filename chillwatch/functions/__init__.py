"""Column expressions: risk rules, JSON message checks and text formatting."""
