"""Data I/O: source tables, databases, saved datasets and scratch storage."""
