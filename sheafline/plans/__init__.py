"""Batch jobs, organised into one package per domain.

Each job takes a SparkSession and ``sf_dir``, the directory containing the input tables as
``NAME.parquet``, and returns its result. Jobs that write tables also accept ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
