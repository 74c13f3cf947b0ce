"""Column expressions: tokens, keywords, file names."""
