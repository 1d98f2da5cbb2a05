"""Document jobs.

Each module holds DataFrame-level transformations and, at its end, the jobs that run them over
stored tables: functions of ``(spark, base_dir)`` that read ``<base_dir>/<table>.parquet``.
"""
