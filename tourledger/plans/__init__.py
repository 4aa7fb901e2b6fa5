"""Predefined queries: each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

They apply the library's transformations to the tables with default parameters. Queries that write use
a working store under `spark.checkpoint.dir`; the input directory is never modified.
"""
