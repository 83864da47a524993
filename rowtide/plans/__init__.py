"""Marketplace jobs, organized into one package per domain.

Jobs take DataFrames, topics, tables and paths. In each package, ``queries`` binds them to a
directory of marketplace tables and ``expected_sql`` defines their expected results in DuckDB SQL
for the tests.
"""
