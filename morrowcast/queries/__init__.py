"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job use a new scratch workspace under ``spark.checkpoint.dir``. To choose the output location,
call the job in :mod:`morrowcast.plans` directly.
"""
