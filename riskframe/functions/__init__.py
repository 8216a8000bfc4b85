"""Scalar functions built from native Spark expressions, without Python UDFs."""
