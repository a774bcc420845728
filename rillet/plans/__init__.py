"""Batch jobs.  Each reads the tables it needs from a folder of Parquet files."""
