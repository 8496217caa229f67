"""Column expressions and related business constants. Nothing here triggers a Spark job."""
