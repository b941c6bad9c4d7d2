"""Column expressions that use only Spark built-ins, so no rows are serialized to Python.

A ``str`` argument is a column name or any SQL expression that needs no enclosing parentheses.
"""
