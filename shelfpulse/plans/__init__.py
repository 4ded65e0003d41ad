"""Predefined queries. Each takes a SparkSession and the directory of the shop's source tables.

Queries that write data use their own scratch directory and never modify the source tables. To
persist their output, call the underlying job or stream with an output path of your choice.

Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL. The tests
compare their results.
"""
