"""Column expressions: guarded casts, UTC arithmetic, string formatting and deal measures."""
