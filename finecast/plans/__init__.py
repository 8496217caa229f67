"""End-to-end jobs. Each takes a SparkSession and a source location and returns a DataFrame.

Jobs that write datasets also take an ``output`` directory, which defaults to a new scratch directory.
"""
