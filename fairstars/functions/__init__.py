"""Column expressions for review validation, UTC calendar arithmetic, and parsing and formatting review lines."""
