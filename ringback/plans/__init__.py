"""Batch jobs, grouped by domain.

Each job is a function from DataFrames to a DataFrame. It has a corresponding named query, taking
``(spark, data_dir)``, that runs the job on a folder of source tables, and usually a ``.sql`` file
of the same name with a DuckDB reference query for the expected result.
"""
