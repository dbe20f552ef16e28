"""Batch jobs over the film data.

A function that takes `(spark, data_dir)` is a job: it reads the raw tables in `data_dir` and
returns a DataFrame. Jobs that write tables also take `out_dir`; if it is omitted, they write to
scratch storage that lasts for the lifetime of the application. The remaining functions take
DataFrames and are transformations shared between jobs.
"""
