"""Models learned from the log with Spark ML."""
