"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
