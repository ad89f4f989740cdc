"""Column expressions for paths, text, sequences, quality scores and GenBank features."""
