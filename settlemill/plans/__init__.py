"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)``, reads Parquet tables from the data directory and returns a
DataFrame. Jobs that write also take ``output``, the warehouse root; without it they perform a dry run.
"""
