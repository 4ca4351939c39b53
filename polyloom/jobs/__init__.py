"""Built-in jobs for an online shop and its supporting systems.

A job is a function that takes a SparkSession and the directory containing the shop's tables, and returns a DataFrame.
Jobs that write data take an `output` directory, which defaults to a new one under the cluster's shared directory.
A .sql file next to a job contains the equivalent DuckDB query, and the tests compare the two results.
"""
