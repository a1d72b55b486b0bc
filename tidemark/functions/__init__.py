"""Column-expression building blocks: JSON access, coercions, maps, times."""
