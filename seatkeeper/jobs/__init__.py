"""Batch jobs that publish files or update persisted tables.

Each job takes an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
