"""Batch jobs, organized by domain.

In each package, the modules define DataFrame transformations, ``queries`` runs them on a directory
of input tables, and ``equivalent_sql`` provides the DuckDB reference queries used by the tests.
"""
