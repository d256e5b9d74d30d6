"""Column expressions built from Spark functions, and Arrow helpers that run on executors."""
