"""Brute-force reference implementations of the queries in plain Python, to verify the Spark jobs.

Each function named after a query takes a ``Dataset`` and yields that query's expected rows.
"""
