"""Batch jobs. Each takes a SparkSession and the directory of the input tables, and returns its result.

Jobs that write take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
