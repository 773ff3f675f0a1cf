"""Runnable jobs and queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs
that depend on business settings take ``rules``.
"""
