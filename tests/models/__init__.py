"""Brute-force reference implementations of the queries in plain Python.

A function with the same name as a query returns its expected rows. For queries with more than one valid
result, a `check_<query>` function asserts the required invariants instead.
"""
