"""Column expressions: trimming, parsing, exact money measures and display formats."""
