"""Batch jobs, with one package per analysis stage.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job defines the same result in plain SQL (see ``spendstrata.statements``).
"""
