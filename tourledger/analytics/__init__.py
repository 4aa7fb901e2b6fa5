"""Analytical queries over the stored history and service logs. All queries take and return DataFrames."""
