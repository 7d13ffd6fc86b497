"""Column-expression builders used across the jobs."""
