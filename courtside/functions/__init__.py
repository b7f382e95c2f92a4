"""Column expressions shared by the jobs; all are built-in Spark functions, no UDFs."""
