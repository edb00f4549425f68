"""Predefined queries. Each takes ``spark`` and an input path, ``source``, and returns a DataFrame.

A query that wraps a job runs it in a scratch directory and returns the published output. Where the
result can be expressed in plain SQL, a DuckDB reference statement follows the query. It is written
for clarity rather than scale, and the tests compare the query's result against it.
"""
