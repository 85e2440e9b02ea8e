"""Batch jobs.

A job is a function that takes a SparkSession and a source directory and returns a DataFrame. Jobs that
write data also take an output directory, which defaults to a new directory in shared scratch space.
"""
