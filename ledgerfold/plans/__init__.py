"""Named queries. Each takes a SparkSession and an input folder and returns a DataFrame.

A query that wraps a job runs it against a temporary store on shared storage and returns the job's published
output. The ``sql`` folder contains DuckDB reference implementations of most queries, which the tests compare against.
"""
