"""Sinks that write results to Parquet tables in the Spark catalog."""
