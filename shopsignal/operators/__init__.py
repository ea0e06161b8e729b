"""Domain-independent DataFrame operators.

Each one handles data skew, where a single key or timestamp accounts for a large share of all rows.
"""
