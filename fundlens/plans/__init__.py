"""The fund's analyses: each takes DataFrames and returns a DataFrame.

The ``*_SQL`` constants beside them state the same results as plain SQL over
views named after the input tables; the tests compare the two.
"""
