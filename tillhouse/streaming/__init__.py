"""Streaming queries that update tables as files arrive in an inbox directory.

Late data is never dropped, and a query stopped at any point resumes without data loss or duplicates.
Each function starts its query and returns it. By default the query processes all available files and
then stops, which suits scheduled runs; with an ``interval`` it keeps running.
"""
