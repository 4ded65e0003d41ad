"""Column expressions that use only built-in Spark functions, so no rows are serialized to Python.

Longer expressions are written in Spark SQL and take column names. This needs a single JVM call,
whereas chaining ``Column`` methods makes dozens per method.
"""
