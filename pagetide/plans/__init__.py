"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a scratch directory and return the data read back from it. To
persist tables between runs, call the underlying job with your own paths.
"""
