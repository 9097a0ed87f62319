"""Column expressions: party labels, vector checks, game-list text, hashed draws."""
