"""Settings shared by the built-in queries."""

# Reference month (YYYYMM) for the queries. The underlying jobs take it as an argument.
AS_OF = 201811
