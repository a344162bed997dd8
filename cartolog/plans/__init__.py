"""Whole jobs: each function takes a SparkSession and the folder holding the
input tables (``changesets.parquet``, ``feature_lines.parquet``, ...) and
returns the job's result DataFrame."""
