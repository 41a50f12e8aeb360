"""Column-level helpers: expressions and the small per-row Python helpers."""
