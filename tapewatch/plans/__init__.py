"""Batch jobs and reports. Each takes a SparkSession and the archive directory, and returns a DataFrame.

Jobs that write a table take a ``destination``. If it is omitted, they write to scratch space as a dry run.
"""
