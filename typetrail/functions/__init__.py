"""Column expressions for JSON values, UTC timestamps, text, word matching and scoring."""
