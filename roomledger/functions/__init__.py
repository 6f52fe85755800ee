"""Column expressions shared by reports and jobs. All use only built-in Spark functions."""
