"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Classes, languages and thresholds are keyword arguments. A job that writes output takes an
``output_dir`` and overwrites its own subdirectory there; by default it writes to a new directory under
``spark.checkpoint.dir``.
"""
