"""Column expressions shared by the batch and streaming jobs, using only built-in Spark functions."""
