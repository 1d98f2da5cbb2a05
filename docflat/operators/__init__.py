"""Table operators: DataFrame in, DataFrame out, built from Spark's own plan nodes."""
