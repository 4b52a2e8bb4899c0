"""Column functions for lenient parsing, monetary amounts, UTC date arithmetic and name sanitization."""
