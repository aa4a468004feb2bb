"""Column -> Column building blocks, all built from Spark SQL functions."""
