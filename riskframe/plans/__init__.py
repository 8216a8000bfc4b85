"""Motor insurance pipelines built from the generic operators."""
