"""Batch jobs. Each takes a SparkSession, the input data directory and optional settings."""
