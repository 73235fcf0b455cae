"""Reports over the raw tables and poll responses. Each is a function that takes DataFrames and returns a DataFrame.

By convention, the ``status``, ``stations``, ``regions`` and ``weather`` arguments are the four raw history tables,
and ``polls`` holds the raw poll responses.
"""
