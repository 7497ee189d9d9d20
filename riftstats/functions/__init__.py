"""Column expressions: value cleaning, scores, game URLs and surrogate keys."""
