"""Batch jobs that read the landing zone and keep the warehouse up to date.

Every job is a function ``(spark, landing_dir, warehouse_dir=None)`` that returns a DataFrame.
If ``warehouse_dir`` is omitted, the job uses a new, empty warehouse in the cluster's shared directory.
"""
