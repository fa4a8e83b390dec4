"""Table-level operators composed from DataFrame operations."""
