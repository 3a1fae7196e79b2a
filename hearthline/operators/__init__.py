"""Table operators: dense ordinals, keyed merges, integrity checks and deletes."""
