"""Batch jobs, grouped by domain.

In each package, the core modules operate on DataFrames and stores, ``queries`` runs them against a
directory of tables, and ``sql`` defines the expected results as DuckDB SQL for the tests.
"""
