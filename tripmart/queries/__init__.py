"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that write data use a new warehouse in the session's shared directory, so they can run
without affecting a real one. ``sql/`` contains DuckDB reference SQL for each query with exact
results; the tests compare the two.
"""
