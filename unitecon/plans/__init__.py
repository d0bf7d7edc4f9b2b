"""Report definitions: each function maps input DataFrames to one result DataFrame.

The modules group the reports by subject.  Several modules also carry, next to
the code, an SQL statement of the same report for DuckDB over the raw tables;
the tests run both and compare them.
"""
