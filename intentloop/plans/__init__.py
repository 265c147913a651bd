"""Batch jobs and reports.

Each job takes a SparkSession and a `source` directory and returns a DataFrame. Jobs that write
also accept a `store`, which defaults to a new store in the shared directory.
"""
