"""Batch jobs that run the plans and write their results.

Each job takes an output directory and has a ``(spark, data_dir)`` entry point that runs it for all
dates, writes to a new directory under ``spark.checkpoint.dir`` and returns the result.
"""
