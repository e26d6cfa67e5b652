"""Column expressions: canonical text, digit tests and the named conditions rules share."""
