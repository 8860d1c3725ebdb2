"""Column expressions and the helpers they run on executors."""
