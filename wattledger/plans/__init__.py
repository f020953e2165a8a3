"""Reports, organized by topic.

In each topic, `reports` contains the DataFrame transformations, `queries` runs them on a directory
of input tables, and the .sql files are equivalent DuckDB queries used to cross-check the results.
"""
