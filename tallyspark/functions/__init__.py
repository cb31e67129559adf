"""Column expressions: cell parsing, label text, rounding and p-values."""
