"""End-to-end jobs.

Each module offers jobs over explicit paths (what a scheduler would run) and
functions of ``(spark, base_dir)`` that run the same work over the tables stored
as ``<base_dir>/<table>.parquet``.
"""
