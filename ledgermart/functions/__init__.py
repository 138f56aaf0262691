"""Column expressions: money parsing, comment masks and text normalisation."""
