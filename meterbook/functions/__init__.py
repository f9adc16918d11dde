"""Column expressions and calendar arithmetic shared by the operators."""
