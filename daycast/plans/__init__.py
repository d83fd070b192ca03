"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs that read
or write stored tables also take a feature store directory, defaulting to a new, empty store. Each module has a
companion ``<module>_sql`` with DuckDB reference queries that the tests compare the job outputs against.
"""
