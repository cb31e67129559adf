"""Reading survey tables and codebooks, typing exports, writing results."""
