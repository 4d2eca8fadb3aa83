"""Reports over the raw data. Each takes `(spark, data)` and options, and returns a DataFrame."""
