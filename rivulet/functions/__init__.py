"""Column expressions and the user-function entry points."""
