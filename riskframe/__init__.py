"""Table profiling, history features and renewal-risk scoring on Apache Spark."""
