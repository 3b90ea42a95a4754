"""Column expressions and value tables shared by every job."""
