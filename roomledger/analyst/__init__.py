"""SQL interface for analysts: views over the tables and reports, business-specific SQL functions, and scripts.

The files in `spark_sql` are executed by Spark.
"""
