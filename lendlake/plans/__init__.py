"""Batch jobs. Each takes a SparkSession and a data source and returns a DataFrame."""
