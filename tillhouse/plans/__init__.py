"""Retail jobs, grouped by subject area.

A job is a function that takes a SparkSession and the source table directory and returns a DataFrame.
Jobs that write output also take a ``warehouse``, which defaults to the session's warehouse. If the
session has none configured, they do a trial run in scratch storage. A ``.sql`` file named
after a job contains the equivalent DuckDB query, which the tests use as a reference.
"""
