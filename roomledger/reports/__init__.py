"""Read-only reports. Each takes a SparkSession, a table source and keyword parameters, and returns a DataFrame."""
